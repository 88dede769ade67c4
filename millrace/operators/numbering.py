"""Gapless global row numbers in key order, computed by all tasks at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import materialize


def range_numbered(rows: DataFrame, order: Sequence[str | Column], name: str = "row_index") -> DataFrame:
    """``rows`` with a first column ``name``: 0, 1, 2, ... in the given order, nulls first.

    Rows are dealt to key ranges and sorted there, each task numbers its own,
    and every range adds the row counts of the ranges before it (one row per
    partition).  The result keeps the ranges as its partitions, in order, so
    files written from it follow the numbers.  Rows equal in every ``order``
    column may take each other's numbers.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    # The identifier holds the partition above bit 33 and the row's place in it below.
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One row per partition, so it can go to every task, and the numbered rows don't move.
    return placed.join(F.broadcast(firsts), part == F.col("part")).select(
        (F.col("first") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias(name), "row.*")
