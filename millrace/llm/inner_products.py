"""Exact top-k search by inner product, with a ball tree in every shard.

Candidates are dealt to shards.  A shard's task puts its vectors into a ball
tree: each node knows a centre and a radius, so no vector below it can have a
larger product with a query q than ``q . centre + |q| * radius``.  Nodes are
visited in the order of that bound, and a node is left out once the bound is
below the query's k-th best score.

Shards are searched in waves, each about four times the size of the one before
it.  A wave starts from the k-th best scores of all earlier ones, so later shards are
mostly dismissed near their roots where vectors differ enough in length or
direction.  The bound only ever saves work: the result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.session import materialize

SHARD, QUERIES = 10_000, 2_000
#: Vectors in a leaf of the tree.
LEAF = 256
GROWTH = 4
_LONGEST = (1 << 63) - 1


class BallTree:
    """Vectors of whole numbers, halved along their widest direction until a leaf holds them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.spans, self.children, centres, radii = [(0, len(ids))], [], [], []
        node = 0
        while node < len(self.spans):
            low, high = self.spans[node]
            rows = order[low:high]
            points = vectors[rows]
            centre = points.mean(0)
            away = np.sqrt(((points - centre) ** 2).sum(1))
            centres.append(centre)
            radii.append(away.max())
            if high - low > LEAF:
                pole = points[away.argmax()]
                other = points[((points - pole) ** 2).sum(1).argmax()]
                half = (high - low) // 2
                order[low:high] = rows[np.argpartition(points @ (pole - other), half)]
                self.children.append((len(self.spans), len(self.spans) + 1))
                self.spans += [(low, low + half), (low + half, high)]
            else:
                self.children.append(())
            node += 1
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no product below the node exceeds."""
        length = np.sqrt((queries ** 2).sum(1))[:, None]
        reach = length * self.radii
        # The last part covers the rounding of double precision.
        return queries @ self.centres.T + reach + 1e-9 * (reach + length * np.sqrt((self.centres ** 2).sum(1)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, needed: np.ndarray) -> list[list[tuple[int, int]]]:
        """Each query's k best as (minus score, id), best first; scores below ``needed`` may be missing."""
        upper, needed = self.bounds(queries), needed.copy()
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        leaves = np.array([n for n, below in enumerate(self.children) if not below])
        home = upper[:, leaves].argmax(1)
        order = np.argsort(home, kind="stable")
        # Queries that start at the same leaf walk the tree together.
        for group in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            waiting = [(-upper[group, 0].max(), 0)]
            while waiting:
                _, node = heapq.heappop(waiting)
                active = group[upper[group, node] >= needed[group]]
                if not len(active):
                    continue
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(waiting, (-upper[active, child].max(), child))
                else:
                    self._scan(node, active, query_ids, queries, k, needed, best)
        return best

    def _scan(self, leaf: int, active: np.ndarray, query_ids, queries, k: int, needed, best) -> None:
        low, high = self.spans[leaf]
        ids, scores = self.ids[low:high], products(queries[active], self.vectors[low:high])
        wanted = (scores >= needed[active][:, None]) & (query_ids[active][:, None] != ids)
        for row in np.flatnonzero(wanted.any(1)).tolist():
            q, at = active[row], np.flatnonzero(wanted[row])
            found = zip((-scores[row, at]).tolist(), ids[at].tolist())
            best[q] = heapq.nsmallest(k, [*best[q], *((int(s), i) for s, i in found)])
            if len(best[q]) == k:
                needed[q] = max(needed[q], at_most(np.array(-best[q][-1][0])))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1) < 2 ** 53:
        return queries @ vectors.T
    whole = lambda rows: np.array([[int(x) for x in row] for row in rows.tolist()], object).reshape(rows.shape)
    return np.clip(whole(queries) @ whole(vectors).T, -_LONGEST, _LONGEST)


def at_most(scores: np.ndarray) -> np.ndarray:
    """Scores in double precision, rounded down where it can't hold them."""
    near = scores.astype(np.float64)
    return np.where(np.abs(near) < 2 ** 53, near, np.nextafter(near, -np.inf))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)


def _search_shard(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            query_ids, wanted = _matrix(queries)
            known = queries.column("needed")
            needed = np.where(known.is_null(), -np.inf, at_most(known.fill_null(0).to_numpy()))
            best = BallTree(*_matrix(candidates)).search(query_ids, wanted, k, needed)
            found = [(q, i, -s) for q, rows in zip(query_ids.tolist(), best) for s, i in rows]
        query, ids, scores = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in (query, ids, scores)], ["query_id", "id", "score"])
    return run


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Each query's k candidates of largest inner product: query_id, rank (from 1), the id and score.

    Every component x first becomes the whole number ``floor(scale * x)``, and
    scores are exact (those beyond 64 bits count as the end of that range).
    Equal scores go to the smaller id.  A query never finds itself or another
    row with its id.  Rows without an id and vectors that are null or hold a
    null or non-finite component take no part; zero and empty vectors do.
    Only vectors with as many components are compared.  Repeated rows count
    once.  Different vectors under one id are separate candidates, and as
    queries they share one list of the best k.  Fewer than k candidates give
    fewer ranks.  Other columns are not read.
    """
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    usable = lambda rows: materialize(rows.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
        "id", F.size("vector").alias("size"), whole.alias("vector")).distinct())
    candidates, queries = usable(candidates), usable(queries)
    shards = max(1, math.ceil(candidates.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / QUERIES))
    part = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high - 1)))
    dealt = candidates.withColumn("shard", part(shards))
    keys = ["size", "shard", "block"]
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    best, low, high = None, 0, 1
    while low < shards:
        reached = queries.withColumn("needed", F.lit(None).cast("long"))
        if best is not None:
            kth = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("needed"))
            reached = queries.join(kth, "id", "left")
        left = reached.withColumn("block", part(blocks)).withColumn("shard", every(low, high))
        right = dealt.where(F.col("shard").between(low, high - 1)).withColumn("block", every(0, blocks))
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search_shard(k), "query_id long, id long, score long")
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        low, high = high, min(shards, high * GROWTH + 1)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")
