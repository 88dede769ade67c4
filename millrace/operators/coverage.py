"""Gaps in what was reported, and figures that late readings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.cleaning import nan_to_null
from millrace.operators.series import canonical_readings, once_per_reading
from millrace.operators.windows import DAY_US, HOUR_US, carry_forward, with_time_bucket
from millrace.session import materialize


def series_outages(readings: DataFrame, gap_us: int = 6 * HOUR_US) -> DataFrame:
    """One row per stretch of more than ``gap_us`` without a value of a device's series, and what the device sent meanwhile.

    A series silent at the end of the table has an open outage up to the table's newest time.
    ``others`` counts readings of the device strictly inside the outage: the
    difference of two running counts, kept by day so that no task holds a whole device.
    """
    times = canonical_readings(readings).groupBy("device", "ts").agg(F.count("*").alias("c"), F.collect_set("series").alias("series"))
    times = materialize(with_time_bucket(times, DAY_US))
    days = times.groupBy("device", "_bucket").agg(F.sum("c").alias("day"))
    device = Window.partitionBy("device")
    earlier = F.sum("day").over(device.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("device", "_bucket", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.sum("day").over(device).alias("total"))
    within = Window.partitionBy("device", "_bucket").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = times.withColumn("upto", F.sum("c").over(within)).join(days, ["device", "_bucket"]).withColumn("upto", F.col("upto") + F.col("earlier"))
    points = counted.select("device", F.explode("series").alias("series"), "_bucket", "ts", (F.col("upto") - F.col("c")).alias("below"), "total",
                            F.struct("ts", "upto").alias("here"))
    before = F.lag("here").over(Window.partitionBy("device", "series", "_bucket").orderBy("ts"))
    points = carry_forward(points.withColumn("previous", before), ["device", "series"], "_bucket", ["ts"], ["here"], fill=False)
    previous = F.coalesce("previous", "_cf_here")
    closed = points.select("device", "series", previous["ts"].alias("started"), F.col("ts").alias("ended"), F.col("ts").alias("until"),
                           (F.col("below") - previous["upto"]).alias("others"))
    newest = times.agg(F.max("ts")).first()[0]
    still_open = points.groupBy("device", "series").agg(F.max("here").alias("last"), F.max("total").alias("total")).select(
        "device", "series", F.col("last.ts").alias("started"), F.lit(None).cast("timestamp").alias("ended"),
        F.lit(newest).cast("timestamp").alias("until"), (F.col("total") - F.col("last.upto")).alias("others"))
    length = F.unix_micros("until") - F.unix_micros("started")
    return closed.unionByName(still_open).where(length > gap_us).select(
        "device", "series", "started", "ended", (length / HOUR_US).alias("hours"), "others")


def restated_days(readings: DataFrame, publish_after_us: int = HOUR_US) -> DataFrame:
    """Daily count and mean of each series as published and as they are now, for days with readings that came later.

    A day is published ``publish_after_us`` after its end.  Of several versions of a reading the
    last one that had arrived counts.
    """
    day = F.to_date("ts")
    published = F.unix_micros("arrived") <= F.unix_micros(F.date_add(day, 1).cast("timestamp")) + publish_after_us
    version = F.struct("arrived", "reading_id")
    value = F.struct(nan_to_null("value").alias("v"))
    # Copies of a reading and its versions meet in the same shuffle.
    keys = ["device", "series", "ts"]
    seen = once_per_reading(readings.repartition(*keys)).withColumn("published", published).groupBy(*keys).agg(
        F.max_by(value, F.when(F.col("published"), version)).alias("then"), F.max_by(value, version).alias("now"),
        F.count(F.when(~F.col("published"), 1)).alias("late"))
    return seen.groupBy("device", "series", day.alias("day")).agg(
        F.sum("late").alias("late"), F.count("then.v").alias("published_n"), F.avg("then.v").alias("published_mean"),
        F.count("now.v").alias("final_n"), F.avg("now.v").alias("final_mean")).where("late > 0")
