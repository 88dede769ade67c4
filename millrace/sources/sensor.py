"""Sensor series source: ``device:series`` mappings over a readings table.

A mapping names one series of one device as ``device:series``.  Scanning a
set of mappings for a time range returns one row per reading with the
mapping text as ``data_var``.  The device, series and time bounds become
filters that reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.series import canonical_readings


def parse_mappings(mappings: Sequence[str]) -> list[tuple[str, str, str]]:
    """Split ``device:series`` texts; a mapping without ':' is rejected before any read."""
    parsed = []
    for m in mappings:
        if not isinstance(m, str) or ":" not in m:
            raise ValueError(f"mapping {m!r} is not in 'device:series' form")
        device, series = m.split(":", 1)
        parsed.append((m, device, series))
    return parsed


def sensor_scan(spark: SparkSession, readings: DataFrame, mappings: Sequence[str],
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Readings of the mapped device series with ts in ``[start, end]`` (both inclusive)."""
    parsed = parse_mappings(mappings)
    x = readings
    cond = None
    for _, device, series in parsed:
        c = (F.col("device") == device) & (F.col("series") == series)
        cond = c if cond is None else (cond | c)
    x = x.where(cond)
    if start is not None:
        x = x.where(F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        x = x.where(F.col("ts") <= F.to_timestamp(F.lit(end)))
    x = canonical_readings(x)
    return x.select("reading_id", F.concat_ws(":", "device", "series").alias("data_var"), "ts", "value")
