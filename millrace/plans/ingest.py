"""Jobs over dropped JSON reading files and replay profiles.

Raw records are ``(source_file, file_modified, line_no, timestamp, key,
value)``: one JSON record per line of a dropped file.  Mappings name which
raw key feeds which observation series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timeparse import parse_timestamps_utc
from millrace.operators import series as S
from millrace.operators.joins import small_side
from millrace.operators.windows import DAY_US, numbered
from millrace.session import work_dir
from millrace.sources.tables import load_table

PIVOT_KEYS = ["boiler_temp", "boiler_pressure", "feed_flow", "tank_level"]

# DuckDB: the same timestamp rules as parse_timestamps_utc.
PARSED_TS_SQL = r"""CASE
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(timestamp AS TIMESTAMPTZ)
  WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(timestamp || '+00:00' AS TIMESTAMPTZ) END"""


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_readings")


PIVOT_READINGS_SQL = f"""
WITH p AS (SELECT {PARSED_TS_SQL} AS ts, key, value FROM raw_readings)
SELECT ts, """ + ", ".join(f"avg(value) FILTER (WHERE key = '{k}') AS {k}" for k in PIVOT_KEYS) + f"""
FROM p WHERE ts IS NOT NULL AND value IS NOT NULL AND key IN ({", ".join(f"'{k}'" for k in PIVOT_KEYS)})
GROUP BY ts
"""


def pivot_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """Long key/value records to one row per parseable instant and one column per key (mean of values)."""
    x = (records.select(parse_timestamps_utc("timestamp").alias("ts"), "key", "value")
         .where(F.col("ts").isNotNull() & F.col("value").isNotNull() & F.col("key").isin(keys)))
    return x.groupBy("ts").pivot("key", keys).agg(F.avg("value")).select("ts", *keys)


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped JSON readings as one row per instant with the boiler, feed and tank keys as columns."""
    return pivot_records(raw_records(spark, data_dir), PIVOT_KEYS)


SYNTHESIZE_TIMESTAMPS_SQL = """
SELECT source_file, line_no, file_modified + line_no * INTERVAL 1 MILLISECOND AS ts FROM raw_readings
"""


def synthesize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in time per record: its file's modification time plus its line number in milliseconds."""
    return S.synthesize_timestamps(raw_records(spark, data_dir))


def check_mappings(records: DataFrame, mappings: DataFrame) -> None:
    """Fail unless every mapped raw key occurs in the records."""
    bad_time = mappings.where(F.col("timestamp_var").isNotNull() & (F.col("timestamp_var") != "timestamp"))
    names = [r[0] for r in bad_time.select("timestamp_var").distinct().collect()]
    if names:
        raise ValueError(f"mappings name unknown time fields: {sorted(names)}")
    keys = records.select("key").distinct()
    missing = mappings.select("data_var").distinct().join(keys, F.col("data_var") == F.col("key"), "left_anti")
    absent = sorted(r[0] for r in missing.collect())
    if absent:
        raise ValueError(f"mapped variables not found in the records: {absent}")


def map_records(records: DataFrame, mappings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(observations, quarantine) from raw records and mappings.

    Observations are one row per (obs_uri, ts): the mean of the matched
    records' non-null values, exact repeats included.  A key mapped twice
    feeds both series.  Records with unparseable time or an unmapped key are
    returned with a reason instead.
    """
    parsed = records.withColumn("ts", parse_timestamps_utc("timestamp"))
    keys = mappings.select(F.col("data_var").alias("key")).distinct().withColumn("_mapped", F.lit(True))
    flagged = parsed.join(small_side(keys), "key", "left")
    reason = (F.when(F.col("ts").isNull(), F.lit("unparseable_time"))
              .when(F.col("_mapped").isNull(), F.lit("unmapped_key")))
    quarantine = (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("source_file", "line_no", "timestamp", "key", "value", "reason"))
    good = flagged.where(F.col("ts").isNotNull() & F.col("_mapped").isNotNull() & F.col("value").isNotNull())
    obs = (good.join(small_side(mappings.select("obs_uri", "data_var")), F.col("key") == F.col("data_var"))
           .groupBy("obs_uri", "ts").agg(F.avg("value").alias("value")))
    return obs, quarantine


JSON_READINGS_INGEST_SQL = f"""
WITH p AS (SELECT {PARSED_TS_SQL} AS ts, key, value FROM raw_readings)
SELECT obs_uri, ts, avg(value) AS value
FROM p JOIN series_mappings m ON p.key = m.data_var
WHERE ts IS NOT NULL AND value IS NOT NULL
GROUP BY obs_uri, ts
"""


def ingest_records(spark: SparkSession, records: DataFrame, mappings: DataFrame, out_dir: str) -> DataFrame:
    """Check mappings, write quarantined records and the observation table; return the table."""
    check_mappings(records, mappings)
    obs, quarantine = map_records(records, mappings)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    obs.write.mode("overwrite").parquet(f"{out_dir}/observations")
    return spark.read.parquet(f"{out_dir}/observations")


def json_readings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dropped JSON readings turned into named observation series by the series mappings."""
    out_dir = out_dir or work_dir(spark, "json_readings_ingest")
    return ingest_records(spark, raw_records(spark, data_dir), load_table(spark, data_dir, "series_mappings"), out_dir)


def wide_rows(records: DataFrame) -> DataFrame:
    """Key/value records as the rows of one wide table per file: source_file, file_modified, row_no, ts and ``values`` by key.

    A file has a row for each parseable instant with a value, numbered from 0
    in time order.  Values of one key and instant are averaged.  Rows are
    numbered within days of a file, so a long file is not one task.
    """
    means = (records.select("source_file", "file_modified", "key", "value", parse_timestamps_utc("timestamp").alias("ts"))
             .where("ts is not null and value is not null").groupBy("source_file", "ts", "key").agg(F.avg("value").alias("value")))
    rows = means.groupBy("source_file", "ts").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("values"))
    files = records.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    return numbered(rows, ["source_file"], ["ts"], DAY_US, name="row_no").join(files, "source_file").select(
        "source_file", "file_modified", (F.col("row_no") - 1).alias("row_no"), "ts", "values")


def map_wide_rows(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Observations from wide files whose mappings each name their own time column.

    ``rows`` has source_file, file_modified, row_no, and maps ``times`` and
    ``values`` by column name.  ``mappings`` has source_file, obs_uri, data_var and
    timestamp_var.  A mapping without a time column takes the one that the
    file's first other mapping (by obs_uri) names.  If no mapping of a file names any, a row's
    time is the file's modification time plus its number in milliseconds.  A
    named column that the file lacks fails the job.
    """
    own = mappings.groupBy("source_file").agg(F.min_by("timestamp_var", F.when(F.col("timestamp_var").isNotNull(), F.col("obs_uri"))).alias("usual"))
    mapped = mappings.join(own, "source_file").select(
        "source_file", "obs_uri", "data_var", F.coalesce("timestamp_var", "usual").alias("time_var"))
    columns = rows.select("source_file", F.explode(F.map_keys("times")).alias("time_var")).distinct()
    read = rows.select("source_file").distinct()
    lacking = mapped.where("time_var is not null").join(read, "source_file", "left_semi").join(
        columns, ["source_file", "time_var"], "left_anti").select("source_file", "time_var").distinct().limit(10).collect()
    if lacking:
        raise ValueError(f"mappings name time columns that their files lack: {sorted(map(tuple, lacking))}")
    generated = F.timestamp_micros(F.unix_micros("file_modified") + F.col("row_no") * 1000)
    return (rows.select("source_file", "file_modified", "row_no", "times", F.explode("values").alias("data_var", "value"))
            .join(mapped, ["source_file", "data_var"])
            .select("source_file", "obs_uri", "row_no", F.when(F.col("time_var").isNull(), generated).otherwise(
                F.try_element_at("times", "time_var")).alias("ts"), "value"))


def ingest_wide_files(spark: SparkSession, rows: DataFrame, mappings: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the observation table of ``map_wide_rows`` and read it back."""
    path = f"{out_dir or work_dir(spark, 'wide_files')}/observations"
    map_wide_rows(rows, mappings).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PROFILE_ROWS = 288
STEP_SECONDS = 60

PERIODIC_EXTEND_SQL = """
WITH r AS (SELECT *, CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000.0) AS BIGINT) AS n FROM cycle_runs),
t AS (SELECT run_id, CAST(i AS INTEGER) AS tick, run_start + i * INTERVAL 60 SECOND AS ts,
             CAST(((start_index + i) % 288 + 288) % 288 AS INTEGER) AS row_index
      FROM r, range(1, greatest(n, 0) + 1) g(i))
SELECT run_id, tick, ts, t.row_index, temp, pressure, flow FROM t LEFT JOIN cycle_profile p ON t.row_index = p.row_index
"""


def periodic_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 288-row cycle profile over every recorded run at a 60 s step."""
    runs = load_table(spark, data_dir, "cycle_runs")
    profile = load_table(spark, data_dir, "cycle_profile")
    return S.periodic_extend(runs, profile, STEP_SECONDS, PROFILE_ROWS)
