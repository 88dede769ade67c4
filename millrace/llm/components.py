"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all ends of the edges ``a`` - ``b``.

    Every node takes the smallest label around it and then its label's label,
    so paths shrink by half or more each round.  A hub with very many
    neighbours only ever meets aggregates of them.
    """
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("label")))
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("low"))
        closer = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("was"), F.least("label", "low").alias("label"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        moved = materialize(closer.join(jump, F.col("label") == F.col("via")).select(
            "node", "was", F.least("label", "far").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label != was").isEmpty():
            return labels.withColumnRenamed("label", "component")
