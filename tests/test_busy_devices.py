"""Alignment of a device that reports very often: its work has to grow in proportion to its readings."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from millrace.operators import regression as R
from millrace.operators import windows
from millrace.operators.series import align_interpolate, latest_values


def busy_day(spark, n: int):
    """Made-up readings of one device within a day: flow and power take turns, pressure is read first and last only."""
    i = F.col("id")
    series = F.when(i.isin(0, n - 1), "pressure").when(i % 2 == 0, "flow").otherwise("power")
    return spark.range(n).select(
        i.alias("reading_id"), F.lit("d").alias("device"), series.alias("series"), F.timestamp_micros(i * 400_000).alias("ts"),
        (i % 97).cast("double").alias("value"), F.lit(None).cast("boolean").alias("is_abnormal"))


def test_next_points_of_a_busy_day_are_found_in_one_pass(spark):
    def seconds(n: int) -> float:
        began = time.time()
        assert align_interpolate(busy_day(spark, n), ["flow", "pressure", "power"]).count() == n - 4
        return time.time() - began

    seconds(1_000)
    assert seconds(160_000) < 10 * max(1.0, seconds(10_000))


def test_target_statistics_of_a_busy_day(spark):
    row = R.ridge_target_stats(busy_day(spark, 20_000)).first()
    assert row["n"] == 19_996
    assert row["target_mean"] == pytest.approx(48, abs=0.5)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [lambda r: latest_values(r, ["flow", "power"])])
def test_only_rows_that_lack_a_value_look_for_it_in_earlier_buckets(spark, job):
    """The others are not shuffled again, nor are all sorted again to find the last of each bucket."""
    plan = plan_of(job(busy_day(spark, 1_000)))
    assert "Union" in plan
    assert "max_by" not in plan


def test_alignment_holds_no_set_of_its_readings(spark):
    """A copy counts once, though no task keeps the readings it has seen in a hash table."""
    twice = busy_day(spark, 40).unionByName(busy_day(spark, 40))
    found = latest_values(twice, ["flow", "pressure", "power"])
    assert sorted(r["reading_id"] for r in found.collect()) == list(range(40))
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(windows, "materialize", lambda df: seen.append(plan_of(df)) or df)
        latest_values(twice, ["flow", "pressure", "power"])
    assert len(seen) == 1 and "Aggregate" not in seen[0]


def test_trailing_moments_keep_their_rows_apart(spark):
    """Small partitions stay apart, because a row's sums take many times its own space."""
    days = spark.range(400).select(F.timestamp_micros(F.col("id") * windows.DAY_US).alias("ts"), F.lit("d").alias("device"))
    sums = windows.trailing_moments(days, ["device"], {"v": F.dayofyear("ts").cast("double")}, windows.DAY_US)
    assert sums.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sums.where("n = 2").count() == 399
