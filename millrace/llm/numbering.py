"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

ROWS_PER_TASK = 250_000


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str, per_task: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, the same in every run.

    Rows are dealt to buckets by a hash of the ``order`` columns and numbered
    inside them; each bucket then adds the rows of the buckets before it.  So
    a group that holds a third of all rows still spreads over many tasks.
    Rows equal in every ``order`` column may take each other's numbers.
    ``rows`` is read up to three times and should be stored.  Group columns
    must not be null.
    """
    buckets = math.ceil(rows.count() / (per_task or ROWS_PER_TASK))
    if buckets <= 1:
        return rows.withColumn(name, (F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) - 1).cast("long"))
    keys = [*groups, "_bucket"]
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn(
        "_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (dealt.withColumn("_own", own).join(firsts, keys)
            .withColumn(name, (F.col("_own") + F.col("_first")).cast("long")).drop("_bucket", "_own", "_first"))
