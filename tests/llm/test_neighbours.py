"""Nearest neighbours against brute force, with ties, odd vectors and several blocks."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm import neighbours


def brute_force(rows, queries, k):
    out = []
    for q, x in queries:
        near = sorted((float(np.sqrt(((np.array(x) - np.array(y)) ** 2).sum())), i) for i, y in rows if i != q and len(y) == len(x))
        out += [(q, n + 1, i, d) for n, (d, i) in enumerate(near[:k])]
    return sorted(out)


def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=24) * rng.choice([0.01, 1, 300])).tolist()) for i in range(900)]
    rows += [(i, [1.0, 2.0, 3.0] + [0.5] * 21) for i in range(900, 1000)]
    return rows + [(i, rng.normal(size=5).tolist()) for i in range(1000, 1006)]


@pytest.mark.parametrize("sizes", [(8000, 2000), (150, 20)])
def test_matches_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(neighbours, "CANDIDATES", sizes[0])
    monkeypatch.setattr(neighbours, "QUERIES", sizes[1])
    rows = vectors()
    odd = [(2000, None), (2010, []), (2020, [0.0] * 24), (2030, [None] + [1.0] * 23), (2040, [float("nan")] * 24),
           (2050, [float("inf")] + [1.0] * 23), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest(table, table.where("vec_id % 10 = 0"), 10).collect()
    expected = brute_force(rows, [r for r in rows if r[0] % 10 == 0], 10)
    assert [tuple(r)[:3] for r in sorted(got)] == [r[:3] for r in expected]
    assert np.allclose([r.score for r in sorted(got)], [r[3] for r in expected], rtol=1e-12)


def test_bounds_hold_every_distance():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(60, 48)), rng.normal(size=(80, 48)) * rng.choice([1e-4, 1, 50], (80, 1))
    low, high = neighbours.bounds(neighbours.Rounded(a), neighbours.Rounded(b))
    exact = np.sqrt(((a[:, None] - b) ** 2).sum(2))
    assert (low <= exact).all() and (exact <= high).all()


def test_empty_tables(spark):
    table = spark.createDataFrame(vectors()[:5], "vec_id long, embedding array<float>")
    assert neighbours.nearest(table.where("false"), table).count() == 0
    assert neighbours.nearest(table, table.where("false")).count() == 0
    assert neighbours.nearest(table, table.where("vec_id = 0")).count() == 4
