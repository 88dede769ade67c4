"""Wide files with time columns of their own, and CSV with a row index."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.plans import ingest
from millrace.session import work_dir
from millrace.sources import files

T = dt.datetime(2025, 1, 1)
ROWS = "source_file string, file_modified timestamp, row_no long, times map<string,timestamp>, values map<string,double>"
MAPPINGS = "source_file string, obs_uri string, data_var string, timestamp_var string"


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def test_each_mapping_takes_its_own_time_column(spark):
    rows = spark.createDataFrame([
        ("a", at(99), 0, {"t1": at(1), "t2": at(2)}, {"x": 1.0, "y": 2.0}), ("a", at(99), 1, {"t1": at(3), "t2": None}, {"y": 3.0}),
        ("b", at(50), 7, {}, {"x": 4.0, "unmapped": 5.0})], ROWS)
    mappings = [("a", "u1", "x", "t1"), ("a", "u2", "y", "t2"), ("a", "u3", "x", None), ("b", "u1", "x", None), ("gone", "u1", "x", "t9")]
    got = ingest.map_wide_rows(rows, spark.createDataFrame(mappings, MAPPINGS)).collect()
    assert {tuple(r) for r in got} == {
        ("a", "u1", 0, at(1), 1.0), ("a", "u2", 0, at(2), 2.0), ("a", "u2", 1, None, 3.0), ("a", "u3", 0, at(1), 1.0),
        ("b", "u1", 7, at(50) + dt.timedelta(milliseconds=7), 4.0)}


def test_a_missing_time_column_fails_the_job(spark):
    rows = spark.createDataFrame([("a", T, 0, {"t1": T}, {"x": 1.0})], ROWS)
    with pytest.raises(ValueError, match="t2"):
        ingest.map_wide_rows(rows, spark.createDataFrame([("a", "u", "x", "t2")], MAPPINGS))


def test_row_index_runs_through_all_files(spark):
    path = work_dir(spark, "row-index") + "/out.csv"
    texts = ['a,b', ' "quoted" ', "two\nlines", "", None]
    rows = spark.createDataFrame([(i, texts[i % 5]) for i in range(1000)], "id long, text string").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # several files from few rows
    try:
        files.csv_sink(rows, path, index="row_index", order=[F.desc("id")])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    back = files.csv_scan(spark, path, "row_index long, id long, text string")
    assert back.select(F.input_file_name()).distinct().count() > 1
    assert sorted(map(tuple, back.collect())) == [(999 - i, i, texts[i % 5]) for i in range(999, -1, -1)]
