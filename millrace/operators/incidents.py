"""Limit breaches grouped into incidents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.cleaning import nan_to_null
from millrace.functions.codes import SERIES_LIMITS
from millrace.operators.series import limit_columns
from millrace.operators.windows import DAY_US, HOUR_US, with_time_bucket


def latest_versions(readings: DataFrame, keys: tuple[str, ...] = ("device", "series", "ts")) -> DataFrame:
    """``keys`` and the value of the version that arrived last (ties: the largest reading_id); it may be missing."""
    return readings.groupBy(*keys).agg(F.max_by(F.struct(nan_to_null("value").alias("value")), F.struct("arrived", "reading_id")).alias("last")).select(
        *keys, "last.value")


def device_incidents(readings: DataFrame, limits: Mapping[str, tuple[float, float]] = SERIES_LIMITS, gap_us: int = 6 * HOUR_US) -> DataFrame:
    """One row per incident: a device's breaches of any series, each at most ``gap_us`` after the one before.

    Only the last version of a reading counts, so a correction can remove a
    breach.  Breaches are first grouped within days of a device; a day has few
    groups, however many breaches, and only these are joined across days.
    """
    low, high = limit_columns(F.col("series"), limits)
    breaches = latest_versions(readings).where((F.col("value") < low) | (F.col("value") > high)).select("device", "series", "ts")
    day = Window.partitionBy("device", "_bucket").orderBy("ts")
    apart = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(day))
    parts = (with_time_bucket(breaches, DAY_US).withColumn("opens", (apart > gap_us).cast("int"))
             .withColumn("part", F.coalesce(F.sum("opens").over(day), F.lit(0)))
             .groupBy("device", "_bucket", "part").agg(
                 F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("breaches"), F.collect_set("series").alias("hit")))
    device = Window.partitionBy("device").orderBy("started")
    apart = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(device))
    joined = parts.withColumn("opens", (apart > gap_us).cast("int")).withColumn("incident", F.coalesce(F.sum("opens").over(device), F.lit(0)))
    return joined.groupBy("device", "incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("breaches").alias("breaches"),
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("series_hit")).drop("incident")
