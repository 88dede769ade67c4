"""The ball-tree search against all products, computed one by one."""

from __future__ import annotations

import math

import numpy as np

from millrace.llm import inner_products
from millrace.llm.inner_products import BallTree, top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, queries, k):
    usable = {(i, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v, _ in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, v in sorted(usable):
        if i in queries:
            found = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(w) == len(v))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(found[:k], 1)]
    return out


def test_equals_all_products_over_several_waves(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "SHARD", 60)
    monkeypatch.setattr(inner_products, "QUERIES", 7)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.2, 2])).tolist(), i) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(90)]  # one very common vector
    rows += [(2000, None, 0), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (2002, [float("nan")] * 6, 0),
             (2003, [float("inf")] * 6, 0), (2004, [0.0] * 6, 0), (None, rows[1][1], 0), (2006, [1.0, 2.0], 0), (2007, [3.0, -2.0], 0),
             (2010, [], 0), (2020, [], 0), rows[5], rows[20]]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, top_products(frame, frame.where("vec_id % 10 = 0"), 5).collect()))
    assert got == expected(rows, {i for i, _, _ in rows if i is not None and i % 10 == 0}, 5)


def test_tree_skips_most_vectors_where_balls_are_apart():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 8)) * 1000
    vectors = np.rint(np.repeat(centres, 500, 0) + rng.normal(size=(20_000, 8)))
    tree = BallTree(np.arange(20_000), vectors)
    seen = []
    scan = tree._scan
    tree._scan = lambda leaf, *rest: (seen.append(leaf), scan(leaf, *rest))
    query = np.rint(centres[:1])
    best = tree.search(np.array([-1]), query, 5, np.array([-np.inf]))[0]
    scores = (vectors @ query[0]).astype(int)
    assert best == sorted((-s, i) for i, s in enumerate(scores.tolist()))[:5]
    assert len(set(seen)) < 10


def test_large_numbers_stay_exact(spark):
    rows = [(0, [1e7, 1.0]), (1, [1e7, 1.0]), (2, [1e7, 2.0]), (3, [1e300, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_products(frame, frame.where("vec_id = 0"), 3).collect()
    square = 2_560_000_000 ** 2
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, (1 << 63) - 1), (2, square + 2 * 65536), (1, square + 65536)]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_products(empty, empty).columns == ["query_id", "rank", "vec_id", "score"]
    assert top_products(empty, empty).count() == 0
