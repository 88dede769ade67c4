"""Sensor-series operators over readings ``(reading_id, device, series, ts, value, is_abnormal, arrived)``.

A reading is identified by ``reading_id``; a redelivered message repeats the
whole row.  Within a device, order is ``ts`` then ``reading_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.cleaning import nan_to_null
from millrace.functions.codes import SERIES_LIMITS
from millrace.operators.joins import small_side
from millrace.operators.windows import (
    DAY_US, carry, carry_forward, numbered, trailing_moments, with_time_bucket,
)
from millrace.session import materialize

ORDER = ["ts", "reading_id"]


def valued(readings: DataFrame) -> DataFrame:
    """NaN values become null and readings without a value are dropped."""
    return readings.withColumn("value", nan_to_null("value")).where(F.col("value").isNotNull())


def once_per_reading(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: copies repeat the whole row, so a hash ``distinct`` is exact."""
    return readings.distinct()


def canonical_readings(readings: DataFrame) -> DataFrame:
    """Readings taken once per reading_id, NaN as null, null values dropped."""
    return once_per_reading(valued(readings))


def limit_columns(series: Column, limits: Mapping[str, tuple[float, float]]) -> tuple[Column, Column]:
    """Per-series minimum and maximum as literal-map lookups (no join needed)."""
    lo_map = F.create_map(*[x for s, (lo, _) in limits.items() for x in (F.lit(s), F.lit(float(lo)))])
    hi_map = F.create_map(*[x for s, (_, hi) in limits.items() for x in (F.lit(s), F.lit(float(hi)))])
    return F.try_element_at(lo_map, series), F.try_element_at(hi_map, series)


def limit_distance(value: Column, minimum: Column, maximum: Column) -> tuple[Column, Column]:
    """(distance, is_abnormal): value - maximum above, value - minimum below, else 0."""
    distance = (F.when(value > maximum, value - maximum)
                .when(value < minimum, value - minimum)
                .otherwise(F.lit(0.0)))
    abnormal = (value > maximum) | (value < minimum)
    return distance, abnormal


def threshold_distance(readings: DataFrame, limits: Mapping[str, tuple[float, float]] = SERIES_LIMITS,
                       minimum: float | None = None, maximum: float | None = None) -> DataFrame:
    """Distance from fixed limits and an out-of-limits flag; the incoming flag is ignored.

    Limits come per series from ``limits`` unless one ``minimum``/``maximum``
    pair is given for all series.  Series without limits give no rows.
    """
    if minimum is not None and maximum is not None:
        lo, hi = F.lit(float(minimum)), F.lit(float(maximum))
    else:
        lo, hi = limit_columns(F.col("series"), limits)
    distance, abnormal = limit_distance(F.col("value"), lo, hi)
    return (readings.where(lo.isNotNull() & hi.isNotNull())
            .select("reading_id", "device", "series", "ts", "value",
                    distance.alias("distance"), abnormal.alias("is_abnormal")))


def rolling_stats(readings: DataFrame, window_us: int = DAY_US, minimum: float = 2.5,
                  maximum: float = 150.0, keys: Sequence[str] = ("device", "series"),
                  dedupe: bool = True) -> DataFrame:
    """Trailing ``[ts - window, ts]`` count, mean and population std per reading.

    Equal timestamps see each other; flagged readings are included.  The flag
    tests the reading's own value against ``minimum``/``maximum``.  Input is
    valued readings (NaN and null dropped); copies of a reading_id are removed
    inside the same shuffle when ``dedupe`` is set.
    """
    stats = trailing_moments(valued(readings), list(keys), {"v": F.col("value")}, window_us, [("v", "v")], once=dedupe)
    return stats.select(
        "reading_id", *keys, "ts", "value", "n", F.col("mean_v").alias("mean"),
        F.sqrt(F.col("sum_v_v") / F.col("n")).alias("std"),
        ((F.col("value") < minimum) | (F.col("value") > maximum)).alias("is_abnormal"))


def limit_breach_report(readings: DataFrame, window_us: int = DAY_US,
                        limits: Mapping[str, tuple[float, float]] = SERIES_LIMITS) -> DataFrame:
    """Readings outside their series limits with distance and trailing one-day n, mean, std."""
    stats = trailing_moments(valued(readings), ["device", "series"], {"v": F.col("value")}, window_us, [("v", "v")], once=True)
    lo, hi = limit_columns(F.col("series"), limits)
    distance, abnormal = limit_distance(F.col("value"), lo, hi)
    return stats.where(abnormal).select(
        "reading_id", "device", "series", "ts", "value", distance.alias("distance"), "n", F.col("mean_v").alias("mean"),
        F.sqrt(F.col("sum_v_v") / F.col("n")).alias("std"))


def backfill(readings: DataFrame, operator, start, end, lookback_us: int,
             ts_col: str = "ts") -> DataFrame:
    """Recompute ``operator`` for the output range ``[start, end]`` only.

    The input is widened back by ``lookback_us`` (the operator's window), the
    operator runs, and the output is trimmed to the range, so rows equal those
    of a full run there.
    """
    start_ts = F.to_timestamp(F.lit(start))
    end_ts = F.to_timestamp(F.lit(end))
    lookback = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lookback_us / 1e6))
    widened = readings.where((F.col(ts_col) >= start_ts - lookback) & (F.col(ts_col) <= end_ts))
    return operator(widened).where((F.col(ts_col) >= start_ts) & (F.col(ts_col) <= end_ts))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def replace_range(rows: DataFrame, target: str, start: Column, end: Column, ts_col: str = "ts") -> None:
    """Replace the rows of ``[start, end]`` in a Parquet table partitioned by UTC ``day``.

    ``rows`` are all rows of that range.  Only the days that the range touches
    are read and rewritten, with their rows outside the range kept.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", F.to_date(ts_col))
    emptied: list = []
    if table_exists(spark, target):
        touched = spark.read.parquet(target).where(F.col("day").between(F.to_date(start), F.to_date(end)))
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        outside = touched.where((F.col(ts_col) < start) | (F.col(ts_col) > end))
        # Stored first, because the files it comes from are about to be replaced.
        rows = materialize(rows.unionByName(outside.select(rows.columns)))
        filled = {r["day"] for r in rows.select("day").distinct().collect()}
        emptied = [d for d in days if d not in filled]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)
    for day in emptied:
        rows.drop("day").where("false").write.mode("overwrite").parquet(f"{target}/day={day}")


def recent_window(readings: DataFrame, days: float = 7.0,
                  keys: Sequence[str] = ("device", "series")) -> DataFrame:
    """Readings with ts >= (latest ts of their key) - days; the anchor is event time."""
    latest = readings.groupBy(*keys).agg(F.max("ts").alias("_latest"))
    span_us = int(round(days * DAY_US))
    return (readings.join(latest, list(keys))
            .where(F.unix_micros("ts") >= F.unix_micros("_latest") - F.lit(span_us))
            .drop("_latest"))


def drop_anomalies(readings: DataFrame, flag: str = "is_abnormal") -> DataFrame:
    """Remove rows flagged true; false and unknown both stay."""
    return readings.where(~F.coalesce(F.col(flag), F.lit(False)))


def population_moments(readings: DataFrame, keys: Sequence[str] = ("device", "series"),
                       value: str = "value") -> DataFrame:
    """n, population variance and standard deviation per key."""
    agg = readings.groupBy(*keys).agg(
        F.count(value).alias("n"), F.var_pop(value).alias("var_pop"), F.stddev_pop(value).alias("std_pop"))
    return agg.where(F.col("n") > 0)


def alternating_threshold(readings: DataFrame, minimum: float, maximum: float,
                          marker: float = 77.0, entity: Sequence[str] = ("device",),
                          bucket_us: int = DAY_US) -> DataFrame:
    """Readings numbered per device across its series; even ones give ``marker`` unflagged.

    Odd ones give the limit distance and flag.  Numbering is a global row
    number per device; it is computed per (device, day) bucket and offset by
    the counts of earlier buckets, so a hot device is not one task.
    """
    x = numbered(readings, list(entity), ORDER, bucket_us)
    distance, abnormal = limit_distance(F.col("value"), F.lit(float(minimum)), F.lit(float(maximum)))
    even = F.col("position") % 2 == 0
    return x.select("reading_id", *entity, "series", "ts", "value", "position",
                    F.when(even, F.lit(float(marker))).otherwise(distance).alias("result"),
                    F.when(even, F.lit(False)).otherwise(abnormal).alias("is_abnormal"))


def merge_series(readings: DataFrame, device: str, series: Sequence[str]) -> DataFrame:
    """Chosen series of one device as one feed, numbered by ts, series name, reading_id."""
    feed = (readings.where((F.col("device") == device) & F.col("series").isin(list(series)))
            .select("reading_id", "device", "series", "ts", "value"))
    return numbered(feed, [], ["ts", "series", "reading_id"], DAY_US).select(
        "reading_id", "device", "series", "ts", "value", "position")


def series_query(readings: DataFrame, device: str, series: str, start=None, end=None,
                 limit: int | None = None, offset: int = 0, ascending: bool = True) -> DataFrame:
    """Range filter (inclusive bounds), sort by time either way, skip, then take.

    ``limit=None`` takes all rows; 0 takes none.  Planned as a top-k when limited.
    """
    x = readings.where((F.col("device") == device) & (F.col("series") == series))
    if start is not None:
        x = x.where(F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        x = x.where(F.col("ts") <= F.to_timestamp(F.lit(end)))
    order = [F.col("ts").asc(), F.col("reading_id").asc()] if ascending else \
        [F.col("ts").desc(), F.col("reading_id").desc()]
    x = x.select("reading_id", "device", "series", "ts", "value")
    if limit is None:
        # Unlimited pages are numbered in parallel by time bucket.
        ranked = numbered(x, [], ORDER, DAY_US, descending=not ascending)
        return (ranked.where(F.col("position") > offset)
                .select("reading_id", "device", "series", "ts", "value",
                        (F.col("position") - offset).cast("int").alias("position")))
    top = x.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    # At most offset + limit rows remain after the top-k, so one ordered task is cheap here.
    return (top.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") > offset)
            .select("reading_id", "device", "series", "ts", "value",
                    (F.col("_rank") - offset).cast("int").alias("position")))


def series_extent(readings: DataFrame, requested: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """First ts, last ts and count per (device, series), plus requested pairs with no data."""
    present = readings.groupBy("device", "series").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("count"))
    if not requested:
        return present
    spark = readings.sparkSession
    wanted = spark.createDataFrame(list(requested), "device string, series string")
    missing = (wanted.join(present.select("device", "series"), ["device", "series"], "left_anti")
               .select("device", "series", F.lit(None).cast("timestamp").alias("first_ts"),
                       F.lit(None).cast("timestamp").alias("last_ts"), F.lit(0).cast("bigint").alias("count")))
    return present.unionByName(missing)


def latest_values(readings: DataFrame, series: Sequence[str], entity: Sequence[str] = ("device",),
                  bucket_us: int = DAY_US) -> DataFrame:
    """Each reading of the chosen series with the latest one of every series so far, in (ts, reading_id) order.

    Output: ``reading_id, *entity, ts`` and per series a struct ``_m_<series>``
    of value ``v``, flag ``f`` and time ``t``, null until it has reported.
    They are computed per (entity, day bucket) and completed with the carried
    last values of earlier buckets.
    """
    picked = readings.where(F.col("series").isin(list(series))).select("reading_id", *entity, "series", "ts", "value", "is_abnormal")
    x = with_time_bucket(picked, bucket_us)
    in_order = Window.partitionBy(*entity, "_bucket").orderBy(*ORDER)
    w = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    member = F.struct(F.col("value").alias("v"), F.coalesce(F.col("is_abnormal"), F.lit(False)).alias("f"),
                      F.unix_micros("ts").alias("t"))
    # Copies repeat the whole row and stand next to each other in this order, so no task holds a set of its rows to find them.
    x = x.select("reading_id", *entity, "ts", "_bucket", F.lead(F.struct("reading_id")).over(in_order).alias("_next"),
                 *[F.last(F.when(F.col("series") == s, member), ignorenulls=True).over(w).alias(f"_m_{s}") for s in series])
    copy = F.coalesce(F.col("_next.reading_id") == F.col("reading_id"), F.lit(False))
    x = x.where(~copy).withColumn("_last", F.col("_next").isNull()).drop("_next")
    return carry_forward(x, list(entity), "_bucket", ORDER, [f"_m_{s}" for s in series], last="_last").drop("_bucket")


def align_asof(readings: DataFrame, series: Sequence[str], entity: Sequence[str] = ("device",),
               bucket_us: int = DAY_US, tolerance_us: int | None = None) -> DataFrame:
    """As-of vectors: once every chosen series has reported, each reading emits the latest values.

    Output per emitting reading: ``reading_id, *entity, ts``, one column per
    series, and ``flagged`` (any member's latest reading flagged true).  With
    ``tolerance_us``, vectors with a member older than that are dropped.
    """
    x = latest_values(readings, series, entity, bucket_us)
    complete = F.lit(True)
    for s in series:
        complete = complete & F.col(f"_m_{s}").isNotNull()
        if tolerance_us is not None:
            complete = complete & (F.unix_micros("ts") - F.col(f"_m_{s}.t") <= tolerance_us)
    flagged = F.lit(False)
    for s in series:
        flagged = flagged | F.col(f"_m_{s}.f")
    return x.where(complete).select("reading_id", *entity, "ts",
                                    *[F.col(f"_m_{s}.v").alias(s) for s in series],
                                    flagged.alias("flagged"))


def align_interpolate(readings: DataFrame, series: Sequence[str], entity: Sequence[str] = ("device",),
                      bucket_us: int = DAY_US) -> DataFrame:
    """Chosen series on the union of their timestamps, linearly interpolated in time.

    Same-ts values of a series are averaged first; axis points needing
    extrapolation for any series are dropped.  Previous and next points are
    found per (entity, day bucket) and carried across buckets.
    """
    picked = readings.where(F.col("series").isin(list(series)))
    # Copies repeat the whole row; the (entity, ts) shuffle removes them and feeds the averages.
    points = (picked.repartition(*entity, "ts").distinct()
              .groupBy(*entity, "ts")
              .agg(*[F.avg(F.when(F.col("series") == s, F.col("value"))).alias(f"_v_{s}") for s in series]))
    x = with_time_bucket(points, bucket_us).withColumn("_tsu", F.unix_micros("ts"))
    upto = (Window.partitionBy(*entity, "_bucket").orderBy("_tsu")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Going back in time, this frame only grows, so Spark passes over each bucket once.
    onward = (Window.partitionBy(*entity, "_bucket").orderBy(F.desc("_tsu"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_items = [f"_p_{s}" for s in series]
    next_items = [f"_n_{s}" for s in series]
    cols = []
    for s in series:
        pt = F.when(F.col(f"_v_{s}").isNotNull(), F.struct(F.col("_tsu").alias("t"), F.col(f"_v_{s}").alias("v")))
        cols += [F.last(pt, ignorenulls=True).over(upto).alias(f"_p_{s}"),
                 F.last(pt, ignorenulls=True).over(onward).alias(f"_n_{s}")]
    x = x.select("*", *cols)
    x = carry(x, list(entity), "_bucket", ["_tsu"], forward=prev_items, backward=next_items)
    out = []
    ok = F.lit(True)
    for s in series:
        p, n = F.col(f"_p_{s}"), F.col(f"_n_{s}")
        ok = ok & p.isNotNull() & n.isNotNull()
        frac = (F.col("_tsu") - p["t"]).cast("double") / (n["t"] - p["t"]).cast("double")
        interp = F.when(n["t"] == p["t"], p["v"]).otherwise(p["v"] + (n["v"] - p["v"]) * frac)
        out.append(F.coalesce(F.col(f"_v_{s}"), interp).alias(s))
    return x.where(ok).select(*entity, "ts", *out)


def synthesize_timestamps(records: DataFrame, base: str = "file_modified",
                          position: str = "line_no") -> DataFrame:
    """Stand-in time per record: the file's modification time plus its position in ms."""
    return records.select("source_file", position,
                          F.timestamp_micros(F.unix_micros(base) + F.col(position).cast("bigint") * 1000).alias("ts"))


def periodic_extend(runs: DataFrame, profile: DataFrame, step_s: int, profile_rows: int | None = None,
                    value_cols: Sequence[str] = ("temp", "pressure", "flow")) -> DataFrame:
    """Replay an N-row profile over each run at a fixed step.

    Tick i = 1 .. floor((run_end - run_start) / step) has ts = run_start + i*step
    and profile row (start_index + i) mod N.  Zero or negative runs give no
    ticks; overlapping runs are replayed independently.  The profile is a
    small fixed table joined on the row index.
    """
    step_us = int(step_s * 1_000_000)
    n_rows = profile_rows if profile_rows is not None else profile.count()
    span = F.unix_micros("run_end") - F.unix_micros("run_start")
    ticks = (runs.withColumn("_n", F.floor(span / F.lit(step_us)))
             .where(F.col("_n") >= 1)
             .withColumn("tick", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n").cast("bigint"))))
             .select("run_id", F.col("tick").cast("int").alias("tick"),
                     F.timestamp_micros(F.unix_micros("run_start") + F.col("tick") * F.lit(step_us)).alias("ts"),
                     F.pmod(F.col("start_index") + F.col("tick"), F.lit(n_rows)).cast("int").alias("row_index")))
    lookup = small_side(profile.select("row_index", *value_cols), rows=n_rows)
    return (ticks.join(lookup, "row_index", "left")
            .select("run_id", "tick", "ts", "row_index", *value_cols))
