"""Nearest neighbours by a block matrix join with 8-bit products and exact distances.

Candidates and queries are dealt to blocks, and every block of queries meets
every block of candidates in one task.  There both are rounded to 8-bit
numbers, whose matrix product gives all distances of the tile at once.  The
length of what rounding left out bounds how far such a distance can be off, so
a candidate is dropped only when it can't be among the nearest.  The survivors'
distances are computed from the original vectors, a heap keeps each query's
nearest in the tile, and the tiles' lists are merged.  The result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.session import materialize

CANDIDATES, QUERIES = 8_000, 2_000
#: Vectors with more components would overflow the exact range of 32-bit products.
_SINGLE = 1_000


class Rounded:
    """Vectors as 8-bit numbers times a scale, with the length of each one's rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.maximum(np.abs(vectors).max(1) / 127, np.finfo(float).tiny)
        digits = np.rint(vectors / self.scale[:, None])
        self.error = np.sqrt(((vectors - digits * self.scale[:, None]) ** 2).sum(1))
        self.square = (digits ** 2).sum(1) * self.scale ** 2
        # Small whole numbers stay exact in floating point, where matrix products are fast.
        self.digits = digits.astype(np.float32 if vectors.shape[1] <= _SINGLE else np.float64)


def bounds(queries: Rounded, candidates: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest distance that each query and candidate can have."""
    product = (queries.digits @ candidates.digits.T).astype(np.float64)
    product *= 2 * queries.scale[:, None] * candidates.scale
    sums = queries.square[:, None] + candidates.square
    rough = np.sqrt(np.maximum(sums - product, 0))
    # The second part covers the rounding of double precision itself.
    slack = queries.error[:, None] + candidates.error + 1e-7 * np.sqrt(sums)
    return rough - slack, rough + slack


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """The k nearest candidates of each query: (query id, candidate id, distance)."""
    # Scaling by a power of two is exact and keeps squares in range.
    power = 2.0 ** -math.frexp(max(np.abs(queries).max(), np.abs(vectors).max()))[1]
    queries, vectors = queries * power, vectors * power
    low, high = bounds(Rounded(queries), Rounded(vectors))
    own = query_ids[:, None] == ids
    high[own] = np.inf
    limit = np.partition(high, min(k, len(ids)) - 1, 1)[:, min(k, len(ids)) - 1]
    found = []
    for q, left in enumerate((low <= limit[:, None]) & ~own):
        left = np.flatnonzero(left)
        distance = np.sqrt(((vectors[left] - queries[q]) ** 2).sum(1)) / power
        found += [(int(query_ids[q]), i, d) for d, i in heapq.nsmallest(k, zip(distance.tolist(), ids[left].tolist()))]
    return found


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)


def _tiles(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            ids, vectors = _matrix(candidates)
            query_ids, wanted = _matrix(queries)
            for at in range(0, len(query_ids), 256):
                found += tile(query_ids[at:at + 256], wanted[at:at + 256], ids, vectors, k)
        query, vec, score = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(score, pa.float64())],
                        ["query_id", "id", "score"])
    return run


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """Each query's k nearest candidates by Euclidean distance: query_id, rank (from 1), the id and score.

    Equal distances go to the smaller id.  A query is not its own neighbour,
    nor is another row with its id.  Rows without an id and vectors that are
    null, empty, zero or hold a null or non-finite component take no part, and
    only vectors with as many components are compared.  Fewer than k
    candidates give fewer ranks.  Other columns are not read.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = lambda rows: rows.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & good & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    candidates, queries = materialize(usable(candidates)), materialize(usable(queries))
    across = max(1, math.ceil(candidates.count() / CANDIDATES))
    down = max(1, math.ceil(queries.count() / QUERIES))
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("down", block(down)).withColumn("across", every(across))
    right = candidates.withColumn("across", block(across)).withColumn("down", every(down))
    keys = ["size", "across", "down"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_tiles(k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
