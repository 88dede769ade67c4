"""Targets against a plain loop, and samples that keep the expected documents and words."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from millrace.llm import mixing


def plain_targets(sizes, weights, ceiling=3):
    total, full = sum(sizes.values()), set()
    while True:
        free = {s for s in sizes if s not in full}
        left = total - sum(ceiling * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > ceiling * sizes[s]}
        if not over:
            return {s: ceiling * sizes[s] if s in full else share[s] for s in sizes}
        full |= over


def test_targets_match_a_plain_loop(spark):
    sizes = {"a": 10, "b": 5000, "c": 70, "d": 900, "e": 3}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    rows = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, size long, weight double")
    got = {r.source: r.target for r in mixing.targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights))


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 900, 400)
    chance = rng.random(400)
    out = mixing.fly(chance, np.ones(400), words, 7)
    still = (out > 0) & (out < 1)
    assert still.sum() <= 2
    assert out.sum() == pytest.approx(chance.sum(), abs=1e-5)
    assert out @ words == pytest.approx(chance @ words, abs=1e-2)
    assert (mixing.fly(chance, np.ones(400), words, 7) == out).all()
    # Over many seeds each document is taken as often as its chance says.
    mean = np.mean([mixing.fly(chance[:30], np.ones(30), words[:30], s) for s in range(3000)], 0)
    assert np.abs(mean - chance[:30]).max() < 0.05


@pytest.mark.parametrize("n", [50, 80, 400, 3000])
def test_sources_of_fifty_documents_come_within_a_percent(n):
    rng = np.random.default_rng(n)
    for seed in range(20):
        words = np.minimum(np.exp(rng.normal(4.5, 1.6, n)).astype(int) + 1, 20_000)
        chance = np.full(n, rng.uniform(0.05, 0.95))
        taken = mixing.settle(chance, np.ones(n), words, seed, True)
        assert set(taken) <= {0, 1}
        assert taken @ words == pytest.approx(chance @ words, rel=0.01)


def corpus(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 60) + str(i), rng.choice(["b", "a", "a", "a", "é", None]), i) for i in range(3000)]
    rows += [(5000, "same text", "a", 1)] * 2 + [(None, "no id", "a", 1), (None, None, "b", 1), (5001, "", "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int").withColumn("row", F.lit(1)).withColumn("_own", F.lit(2))


def test_taken_words_come_near_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 150)
    docs = corpus(spark)
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("é", 1.0), (None, 5.0), ("absent", 2.0)], "source string, weight double")
    plan = mixing.plan_mix(docs, weights).collect()
    taken, target = Counter(), {}
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"] * r.rows
        target[r.source] = (r.target, r.source_size)
    for source, (goal, size) in target.items():
        assert abs(taken[source] - goal) <= 60, source
    assert sum(goal for goal, _ in target.values()) == pytest.approx(sum(size for _, size in target.values()))
    again = mixing.plan_mix(docs.repartition(5), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))

    out = Counter((r.doc_id, r.text, r.source) for r in mixing.mix(docs, weights).collect())
    assert out == +expected_rows(docs, plan)
    assert mixing.mix(docs, weights).columns == docs.columns


def expected_rows(docs, plan):
    by_key = defaultdict(list)
    for r in plan:
        by_key[r.id, r.source, r["size"]].append(r)
    found = Counter()
    for r in docs.distinct().collect():
        matches = by_key[r.doc_id, r.source, len((r.text or "").split())]
        assert len(matches) == 1
        found[r.doc_id, r.text, r.source] += matches[0].copies * matches[0].rows
    return found


def test_empty_table_and_missing_weights(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.mix(docs.where("false"), weights).count() == 0
    assert {r.source for r in mixing.mix(docs, weights).select("source").distinct().collect()} == {"a"}
