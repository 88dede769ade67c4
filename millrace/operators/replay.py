"""Recomputing a past range of an adaptive model's results without running it over all history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.series import align_asof
from millrace.operators.windows import DAY_US
from millrace.session import materialize


def replay_starts(readings: DataFrame, series: Sequence[str], start: Column, end: Column, window_us: int, entity: str = "device") -> DataFrame:
    """For each entity, a time from which on a run gives the same results in ``[start, end]`` as one over all history.

    The model in force at ``start`` was fitted at the last unflagged vector
    before it, on the window before that.  A run is right from there on if
    all series have reported before that window.  Most entities
    need little more than the window itself; only for the others are twice as
    many days read, and so on until nothing older is left.
    """
    readings = readings.where(F.col("series").isin(*series) & (F.col("ts") <= end))
    oldest = readings.agg(F.min("ts")).first()[0]
    left = readings.where(F.col("ts") >= start).select(entity).distinct()
    days, found = 2 * -(-window_us // DAY_US), None
    while True:
        since = F.greatest(start - F.make_dt_interval(F.lit(days)), F.lit(oldest))
        vectors = align_asof(readings.where((F.col("ts") >= since) & (F.col("ts") < start)).join(left, entity, "left_semi"), series, (entity,))
        known = vectors.groupBy(entity).agg(F.min("ts").alias("first"), F.max(F.when(~F.col("flagged"), F.col("ts"))).alias("fitted"))
        enough = F.coalesce(F.unix_micros("first") < F.unix_micros("fitted") - window_us, F.lit(False)) | (since <= F.lit(oldest))
        tried = materialize(left.join(known, entity, "left").select(entity, since.alias("since"), enough.alias("enough")))
        done = tried.where("enough").drop("enough")
        found = done if found is None else found.unionByName(done)
        left = tried.where("not enough").select(entity)
        if left.isEmpty():
            return found
        days *= 2


def replayed(readings: DataFrame, series: Sequence[str], start: Column, end: Column, window_us: int, entity: str = "device") -> DataFrame:
    """The readings that an adaptive model needs for its results in ``[start, end]``."""
    starts = replay_starts(readings, series, start, end, window_us, entity)
    needed = readings.where(F.col("series").isin(*series) & (F.col("ts") <= end)).join(starts, entity)
    return needed.where(F.col("ts") >= F.col("since")).drop("since")
