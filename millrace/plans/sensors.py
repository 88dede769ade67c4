"""Sensor-reading jobs over the ``sensor_readings`` table.

Every job reads delivered readings, takes each ``reading_id`` once, treats a
NaN value as missing and (unless stated) ignores readings without a value.
Reference SQL constants state the same results for DuckDB over the same
tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.cleaning import nan_to_null
from millrace.functions.codes import KNOWN_SERIES, SERIES_LIMITS
from millrace.operators import coverage, incidents
from millrace.operators import series as S
from millrace.operators.windows import DAY_US, HOUR_US
from millrace.session import work_dir
from millrace.sources.tables import load_table

# Shared DuckDB prelude: readings once per reading_id, NaN as null, valued readings only.
READINGS_CTE = """
WITH r AS (
  SELECT DISTINCT reading_id, device, series, ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, is_abnormal, arrived
  FROM sensor_readings
), v AS (SELECT * FROM r WHERE value IS NOT NULL),
lim(series, minimum, maximum) AS (VALUES
  ('inlet_temp', 30.0, 50.0), ('outlet_temp', 50.0, 80.0), ('pressure', 4.0, 8.0),
  ('flow', 80.0, 160.0), ('power', 100.0, 180.0), ('vibration', 0.0, 6.0),
  ('humidity', 20.0, 70.0), ('door_open', 0.0, 1.0))
"""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings")


def canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.canonical_readings(readings(spark, data_dir))


def valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a value, copies still present (for operators that remove them in their own shuffle)."""
    return S.valued(readings(spark, data_dir))


def once_within(x: DataFrame, keys: list[str]) -> DataFrame:
    """Drop copies of a reading_id by grouping on the later grouping keys plus reading_id.

    Copies agree on every column, so any copy's values will do; the group
    key includes reading_id, so a hot key is spread over all tasks.
    """
    others = [c for c in x.columns if c not in (*keys, "reading_id")]
    return (x.groupBy(*keys, "reading_id").agg(F.any_value(F.struct(*others)).alias("_r"))
            .select(*keys, "reading_id", "_r.*"))


# ---------------------------------------------------------------- thresholds

THRESHOLD_DISTANCE_SQL = READINGS_CTE + """
SELECT reading_id, device, v.series, ts, value,
       CASE WHEN value > maximum THEN value - maximum WHEN value < minimum THEN value - minimum ELSE 0.0 END AS distance,
       (value > maximum OR value < minimum) AS is_abnormal
FROM v JOIN lim ON v.series = lim.series
"""


def threshold_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every reading from its series' limits, with an out-of-limits flag."""
    return S.threshold_distance(canonical(spark, data_dir), SERIES_LIMITS)


ROLLING_STATS_SQL = READINGS_CTE + """
SELECT reading_id, device, series, ts, value,
       count(*) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS std,
       (value < 2.5 OR value > 150) AS is_abnormal
FROM v
WINDOW w AS (PARTITION BY device, series ORDER BY ts RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW)
"""


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-day n, mean and population std per reading, flagged outside 2.5..150."""
    return S.rolling_stats(readings(spark, data_dir), DAY_US, 2.5, 150.0)


LIMIT_BREACH_REPORT_SQL = READINGS_CTE + """
, s AS (
  SELECT reading_id, device, v.series, ts, value, minimum, maximum,
         count(*) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS std
  FROM v JOIN lim ON v.series = lim.series
  WINDOW w AS (PARTITION BY device, v.series ORDER BY ts RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW)
)
SELECT reading_id, device, series, ts, value,
       CASE WHEN value > maximum THEN value - maximum ELSE value - minimum END AS distance, n, mean, std
FROM s WHERE value > maximum OR value < minimum
"""


def limit_breach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that broke their series limits, by how much, with trailing one-day n, mean, std."""
    return S.limit_breach_report(readings(spark, data_dir), DAY_US, SERIES_LIMITS)


BACKFILL_START = "2025-02-10T00:00:00Z"
BACKFILL_END = "2025-02-12T23:59:59Z"

ROLLING_BACKFILL_SQL = "SELECT * FROM (" + ROLLING_STATS_SQL + """) t
WHERE ts >= TIMESTAMPTZ '2025-02-10 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-02-12 23:59:59+00'
"""


def rolling_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Recompute one-day rolling statistics for a past range and replace only that range.

    The target is a Parquet table partitioned by UTC day.  The days that the
    range touches are rewritten with their rows outside the range as they
    were; a day left without rows is emptied, and other days are not read.
    """
    target = target or f"{work_dir(spark, 'rolling_backfill')}/rolling_stats"

    def op(df):
        return S.rolling_stats(df, DAY_US, 2.5, 150.0)

    rows = S.backfill(readings(spark, data_dir), op, BACKFILL_START, BACKFILL_END, DAY_US)
    start, end = F.to_timestamp(F.lit(BACKFILL_START)), F.to_timestamp(F.lit(BACKFILL_END))
    S.replace_range(rows, target, start, end)
    return (spark.read.parquet(target).where((F.col("ts") >= start) & (F.col("ts") <= end))
            .select("reading_id", "device", "series", "ts", "value", "n", "mean", "std", "is_abnormal"))


ALTERNATING_THRESHOLD_SQL = READINGS_CTE + """
, p AS (SELECT *, row_number() OVER (PARTITION BY device ORDER BY ts, reading_id) AS position FROM v)
SELECT reading_id, device, series, ts, value, position,
       CASE WHEN position % 2 = 0 THEN 77.0 WHEN value > 150 THEN value - 150 WHEN value < 2.5 THEN value - 2.5 ELSE 0.0 END AS result,
       CASE WHEN position % 2 = 0 THEN false ELSE (value > 150 OR value < 2.5) END AS is_abnormal
FROM p
"""


def alternating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold scoring where every second reading of a device gives the marker 77."""
    return S.alternating_threshold(canonical(spark, data_dir), 2.5, 150.0, 77.0)


# ---------------------------------------------------------------- summaries

DEVICE_DAILY_HEALTH_SQL = READINGS_CTE + """
SELECT device, v.series, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, avg(value) AS mean,
       min(value) AS min, max(value) AS max,
       count(*) FILTER (WHERE value > maximum OR value < minimum) AS breaches,
       count(*) FILTER (WHERE is_abnormal) AS flagged,
       count(*) FILTER (WHERE is_abnormal IS NULL) AS unknown
FROM v LEFT JOIN lim ON v.series = lim.series
GROUP BY ALL
"""


def device_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, series and UTC day: volume, level, extremes, limit breaches and upstream flags.

    Copies are removed by grouping on (device, series, day, reading_id), which
    spreads even a hot device-day over all tasks; the daily figures are then a
    partial (map-side) aggregate, so only one small row per group and task is
    shuffled.
    """
    x = S.valued(readings(spark, data_dir)).withColumn("day", F.to_date("ts"))
    x = once_within(x, ["device", "series", "day"])
    lo, hi = S.limit_columns(F.col("series"), SERIES_LIMITS)
    breach = (F.col("value") > hi) | (F.col("value") < lo)
    agg = x.groupBy("device", "series", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count(F.when(breach, 1)).alias("breaches"),
        F.count(F.when(F.col("is_abnormal"), 1)).alias("flagged"),
        F.count(F.when(F.col("is_abnormal").isNull(), 1)).alias("unknown"))
    return agg.select("device", "series", "day", "n", "mean",
                      "min", "max", "breaches", "flagged", "unknown")


POPULATION_MOMENTS_SQL = READINGS_CTE + """
SELECT device, series, count(*) AS n, var_pop(value) AS var_pop, stddev_pop(value) AS std_pop
FROM v GROUP BY device, series
"""


def population_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance and standard deviation of each device series."""
    x = once_within(S.valued(readings(spark, data_dir)), ["device", "series"])
    return S.population_moments(x)


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device, series, ts, arrived FROM sensor_readings),
x AS (
  SELECT *, reading_id > min(reading_id) OVER (PARTITION BY device, series, ts) AS resent,
         (epoch_us(arrived) - epoch_us(ts)) / 1e6 AS delay_s
  FROM r)
SELECT device, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(arrived) - epoch_us(ts) > 3600000000) AS late,
       count(*) FILTER (WHERE resent) AS resent, max(delay_s) AS max_delay_s
FROM x GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_us: int = HOUR_US) -> DataFrame:
    """Per device and UTC day: readings, late arrivals, re-sent readings and the worst delay.

    One shuffle by (device, series, ts) brings copies and re-sends together (a
    re-send is every reading of a (device, series, ts) beyond the one with the
    smallest reading_id).  They are told apart in sorted order, which needs no
    table of all readings in memory, and added up by day.
    """
    x = readings(spark, data_dir).select("reading_id", "device", "series", "ts", "arrived")
    delay = F.unix_micros("arrived") - F.unix_micros("ts")
    previous = F.lag("reading_id").over(Window.partitionBy("device", "series", "ts").orderBy("reading_id"))
    once = x.select("device", "ts", "reading_id", delay.alias("delay"), previous.alias("previous")).where(
        F.col("previous").isNull() | (F.col("previous") != F.col("reading_id")))
    return (once.groupBy("device", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("delay") > late_after_us, 1)).alias("late"),
                 F.count("previous").alias("resent"), (F.max("delay") / F.lit(1e6)).alias("max_delay_s")))


# ---------------------------------------------------------------- quarantine and upsert

READING_QUARANTINE_SQL = """
WITH c AS (SELECT reading_id, any_value(series) AS series, any_value(value) AS value, count(*) AS copies
           FROM sensor_readings GROUP BY reading_id),
o AS (
  SELECT 'duplicate_delivery' AS outcome, sum(copies - 1) AS rows FROM c
  UNION ALL
  SELECT CASE WHEN value IS NULL OR isnan(value) THEN 'missing_value'
              WHEN series NOT IN ('inlet_temp','outlet_temp','pressure','flow','power','vibration','humidity','door_open')
                   OR series IS NULL THEN 'unknown_series'
              ELSE 'clean' END, count(*) FROM c GROUP BY 1)
SELECT outcome, CAST(sum(rows) AS BIGINT) AS rows FROM o GROUP BY outcome HAVING sum(rows) > 0
"""


def quarantine_readings(raw: DataFrame, known_series=KNOWN_SERIES) -> DataFrame:
    """Every delivered row with its outcome: duplicate_delivery, missing_value, unknown_series or clean.

    Copies of a reading_id are identical, so each reading_id is reduced to one
    row and a copy count by a partial aggregate; the extra copies are emitted
    again as duplicate rows, keeping every delivered row accounted for.
    """
    cols = [c for c in raw.columns if c != "reading_id"]
    grouped = raw.groupBy("reading_id").agg(F.any_value(F.struct(*cols)).alias("_r"),
                                             F.count(F.lit(1)).alias("_copies"))
    first = grouped.select("reading_id", "_r.*", "_copies")
    outcome = (F.when(F.col("value").isNull() | F.isnan("value"), F.lit("missing_value"))
               .when(~F.coalesce(F.col("series").isin(list(known_series)), F.lit(False)), F.lit("unknown_series"))
               .otherwise(F.lit("clean")))
    firsts = first.withColumn("outcome", outcome)
    extras = (first.where(F.col("_copies") > 1)
              .withColumn("_k", F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("_copies"))))
              .drop("_k").withColumn("outcome", F.lit("duplicate_delivery")))
    return firsts.unionByName(extras).drop("_copies")


def reading_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate readings, write clean and quarantined rows, and count rows per outcome."""
    out_dir = out_dir or work_dir(spark, "reading_quarantine")
    outcomes = quarantine_readings(readings(spark, data_dir)).checkpoint()
    (outcomes.where(F.col("outcome") == "clean").drop("outcome")
     .write.mode("overwrite").parquet(f"{out_dir}/clean"))
    (outcomes.where(F.col("outcome") != "clean")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    clean = spark.read.parquet(f"{out_dir}/clean").select(F.lit("clean").alias("outcome"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("outcome")
    return clean.unionByName(bad).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


OBSERVATION_UPSERT_SQL = """
SELECT device, series, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, is_abnormal, reading_id, arrived
FROM (SELECT *, row_number() OVER (PARTITION BY device, series, ts ORDER BY arrived DESC, reading_id DESC) AS k
      FROM sensor_readings) t
WHERE k = 1
"""

OBSERVATION_COLUMNS = ["device", "series", "ts", "value", "is_abnormal", "reading_id", "arrived"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (device, series, ts): the reading with the latest arrival, then largest reading_id."""
    fields = F.struct(*[F.col(c) for c in ("value", "is_abnormal", "reading_id", "arrived")])
    order = F.struct(F.col("arrived"), F.col("reading_id"))
    return (rows.groupBy("device", "series", "ts").agg(F.max_by(fields, order).alias("_w"))
            .select("device", "series", "ts", "_w.*"))


def upsert_observations(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge readings into a day-partitioned observation table keyed by (device, series, ts).

    Only the days touched by the incoming rows are read, merged and
    rewritten (dynamic partition overwrite).  Later arrivals replace earlier
    ones; re-merging the same rows, or merging in batches in any order,
    gives the same table.
    """
    new = incoming.select(*OBSERVATION_COLUMNS).withColumn("value", nan_to_null("value"))
    new = new.withColumn("day", F.to_date("ts"))
    try:
        current = spark.read.parquet(table_path)
        days = new.select("day").distinct()
        touched = current.join(days, "day", "left_semi")
        merged_input = new.unionByName(touched.select(*OBSERVATION_COLUMNS, "day"))
    except Exception as exc:  # first merge: no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        merged_input = new
    # Range partitioning on (day, key) gives each task a contiguous run of days,
    # so a task writes into one or two day folders (a large day is split by the
    # sampled bounds) instead of every task writing a small file into every day.
    # The checkpoint fixes the merged rows before the days they came from are overwritten.
    merged = (latest_per_key(merged_input).withColumn("day", F.to_date("ts"))
              .repartitionByRange("day", "device", "series", "ts").checkpoint())
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path))
    return spark.read.parquet(table_path).select(*OBSERVATION_COLUMNS)


def observation_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge all delivered readings into the observation table and return the table."""
    table_path = table_path or f"{work_dir(spark, 'observation_upsert')}/observations"
    return upsert_observations(spark, readings(spark, data_dir), table_path)


# ---------------------------------------------------------------- windows and paging

RECENT_WINDOW_SQL = READINGS_CTE + """
SELECT reading_id, device, series, ts, value FROM (
  SELECT *, max(ts) OVER (PARTITION BY device, series) AS latest FROM v) t
WHERE ts >= latest - INTERVAL 7 DAY
"""


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device series' most recent seven days of readings."""
    return S.recent_window(canonical(spark, data_dir), 7.0).select(
        "reading_id", "device", "series", "ts", "value")


DROP_FLAGGED_READINGS_SQL = READINGS_CTE + """
SELECT reading_id, device, series, ts, value FROM v WHERE is_abnormal IS NOT TRUE
"""


def drop_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings not flagged abnormal upstream (unknown and normal stay)."""
    return S.drop_anomalies(S.valued(readings(spark, data_dir))).dropDuplicates(["reading_id"]).select(
        "reading_id", "device", "series", "ts", "value")


MERGE_SERIES_SQL = READINGS_CTE + """
SELECT reading_id, device, series, ts, value,
       row_number() OVER (ORDER BY ts, series, reading_id) AS position
FROM v WHERE device = 'press-0001' AND series IN ('pressure', 'flow')
"""


def merge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure and flow of press-0001 as one tagged feed ordered by time, then series."""
    return S.merge_series(canonical(spark, data_dir), "press-0001", ["pressure", "flow"])


SERIES_QUERY_SQL = READINGS_CTE + """
SELECT reading_id, device, series, ts, value, CAST(row_number() OVER (ORDER BY ts DESC, reading_id DESC) - 10 AS INTEGER) AS position
FROM v WHERE device = 'press-0001' AND series = 'pressure'
  AND ts >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-02-28 23:59:59+00'
ORDER BY ts DESC, reading_id DESC LIMIT 100 OFFSET 10
"""


def series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page of press-0001 pressure in February, newest first: skip 10, take 100."""
    return S.series_query(canonical(spark, data_dir), "press-0001", "pressure",
                          "2025-02-01T00:00:00Z", "2025-02-28T23:59:59Z", limit=100, offset=10, ascending=False)


SERIES_EXTENT_SQL = READINGS_CTE + """
, p AS (SELECT device, series, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS count FROM v GROUP BY ALL)
SELECT * FROM p
UNION ALL
SELECT 'press-0001', 'humidity', NULL, NULL, 0
WHERE NOT EXISTS (SELECT 1 FROM p WHERE device = 'press-0001' AND series = 'humidity')
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time, last time and count of every device series, plus press-0001 humidity if absent."""
    x = once_within(S.valued(readings(spark, data_dir)), ["device", "series"])
    return S.series_extent(x, [("press-0001", "humidity")])


SENSOR_SCAN_SQL = READINGS_CTE + """
SELECT reading_id, device || ':' || series AS data_var, ts, value FROM v
WHERE device || ':' || series IN ('press-0001:pressure', 'press-0001:flow')
  AND ts >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-02-07 23:59:59+00'
"""


def sensor_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen device series for a time range, served as a sensor source would."""
    from millrace.sources.sensor import sensor_scan as scan
    return scan(spark, readings(spark, data_dir), ["press-0001:pressure", "press-0001:flow"],
                "2025-02-01T00:00:00Z", "2025-02-07T23:59:59Z")


# ---------------------------------------------------------------- incidents

DEVICE_INCIDENTS_SQL = READINGS_CTE + """
, last AS (SELECT device, series, ts, arg_max(coalesce(value, 'NaN'::DOUBLE), (arrived, reading_id)) AS value FROM r GROUP BY device, series, ts)
, b AS (SELECT device, last.series, ts FROM last JOIN lim ON last.series = lim.series
        WHERE NOT isnan(value) AND (value < minimum OR value > maximum))
, o AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 6 HOUR, false)::INT AS opens FROM b WINDOW w AS (PARTITION BY device ORDER BY ts))
, i AS (SELECT *, sum(opens) OVER (PARTITION BY device ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident FROM o)
SELECT device, min(ts) AS started, max(ts) AS ended, count(*) AS breaches, count(DISTINCT series) AS series_hit FROM i GROUP BY device, incident
"""


def device_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's limit breaches as incidents, with six quiet hours between two of them."""
    return incidents.device_incidents(readings(spark, data_dir))


# ---------------------------------------------------------------- outages, restatements, wear

SERIES_OUTAGES_SQL = READINGS_CTE + """
, s AS (SELECT DISTINCT device, series, ts FROM v)
, g AS (SELECT device, series, ts AS started, lead(ts) OVER (PARTITION BY device, series ORDER BY ts) AS ended, (SELECT max(ts) FROM v) AS newest FROM s)
, o AS (SELECT *, epoch_us(coalesce(ended, newest)) - epoch_us(started) AS us FROM g WHERE coalesce(ended, newest) - started > INTERVAL 6 HOUR)
SELECT o.device, o.series, started, ended, any_value(us) / 3600000000.0 AS hours, count(v.reading_id) AS others
FROM o LEFT JOIN v ON v.device = o.device AND v.series <> o.series AND v.ts > started AND (ended IS NULL OR v.ts < ended)
GROUP BY o.device, o.series, started, ended
"""


def series_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device series fell silent for over six hours, and whether the rest of the device kept reporting."""
    return coverage.series_outages(readings(spark, data_dir))


RESTATED_DAYS_SQL = READINGS_CTE + """
, d AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM r)
, p AS (SELECT *, timezone('UTC', arrived) <= day + INTERVAL 25 HOUR AS published FROM d)
, o AS (SELECT device, series, day, ts, count(*) FILTER (WHERE NOT published) AS late,
               arg_max(coalesce(value, 'NaN'::DOUBLE), (arrived, reading_id)) FILTER (WHERE published) AS before,
               arg_max(coalesce(value, 'NaN'::DOUBLE), (arrived, reading_id)) AS after
        FROM p GROUP BY device, series, day, ts)
SELECT device, series, day, sum(late)::BIGINT AS late, count(before) FILTER (WHERE NOT isnan(before)) AS published_n,
       avg(before) FILTER (WHERE NOT isnan(before)) AS published_mean, count(after) FILTER (WHERE NOT isnan(after)) AS final_n,
       avg(after) FILTER (WHERE NOT isnan(after)) AS final_mean
FROM o GROUP BY device, series, day HAVING sum(late) > 0
"""


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures that late or corrected readings changed after they were published, one hour after the day."""
    return coverage.restated_days(readings(spark, data_dir))


SPECIFIC_POWER_SQL = READINGS_CTE + """
, e AS (SELECT device, ts, arg_max(value, reading_id) FILTER (WHERE series = 'flow') AS f,
               arg_max(value, reading_id) FILTER (WHERE series = 'power') AS p
        FROM v WHERE series IN ('flow', 'power') GROUP BY device, ts)
, l AS (SELECT device, ts, last_value(f IGNORE NULLS) OVER w AS flow, last_value(p IGNORE NULLS) OVER w AS power,
               last_value(CASE WHEN f IS NOT NULL THEN ts END IGNORE NULLS) OVER w AS ft,
               last_value(CASE WHEN p IS NOT NULL THEN ts END IGNORE NULLS) OVER w AS pt
        FROM e WINDOW w AS (PARTITION BY device ORDER BY ts ROWS UNBOUNDED PRECEDING))
SELECT device, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS pairs, avg(flow) AS flow, avg(power) AS power,
       CASE WHEN sum(flow) <> 0 THEN sum(power) / sum(flow) END AS specific_power
FROM l WHERE ts - ft <= INTERVAL 10 MINUTE AND ts - pt <= INTERVAL 10 MINUTE GROUP BY ALL
"""


def specific_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily power per unit of flow of each device, from readings at most ten minutes apart: it rises with wear."""
    pairs = S.align_asof(S.valued(readings(spark, data_dir)), ["flow", "power"], tolerance_us=600_000_000)
    # The last vector of an instant has the final version of both values.
    instants = pairs.groupBy("device", "ts").agg(F.max_by(F.struct("flow", "power"), "reading_id").alias("pair"))
    return instants.groupBy("device", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("pairs"), F.avg("pair.flow").alias("flow"), F.avg("pair.power").alias("power"),
        F.try_divide(F.sum("pair.power"), F.sum("pair.flow")).alias("specific_power"))
