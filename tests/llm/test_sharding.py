"""Shards are even, gapless, the same in every run, and keep equal texts together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from millrace.llm import numbering, sharding


def corpus(spark, hot):
    """Made-up texts: groups of copies, single texts and, if ``hot``, a text that a third of all rows share."""
    rng = random.Random(6)
    texts = [f"copy of {rng.randint(0, 150)}" for _ in range(700)] + [f"single {i} é" for i in range(1300)]
    texts += [None, "", None] + ["everywhere"] * (1000 if hot else 0)
    rows = [(rng.choice([None, 3, 3]) if i % 500 == 0 else i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int")


@pytest.mark.parametrize("hot", [False, True])
def test_counts_differ_by_one_and_groups_stay_together(spark, monkeypatch, hot):
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 400)
    docs = corpus(spark, hot)
    out = sharding.assign_shards(docs, 12).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert set(slots) == set(range(12)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == Counter(
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts)
    where = defaultdict(Counter)
    for r in out:
        where[r.text_crc32][r.shard] += 1
    copies = [where[zlib.crc32(t.encode())] for t in {t for _, t in texts if t.startswith("copy")}]
    together = sum(max(c.values()) for c in copies)
    assert together >= 0.97 * sum(sum(c.values()) for c in copies)
    again = sharding.assign_shards(docs.repartition(7), 12).collect()
    assert Counter(map(str, again)) == Counter(map(str, out))


@pytest.mark.parametrize("scale", [1, 40])
def test_groups_up_to_a_shard_stay_whole(spark, scale):
    # Twelve shards of 10 * scale rows; the largest group needs three of them.
    groups = {"a": 25, "b": 10, "c": 9, "d": 7, "e": 6, "f": 4, "g": 3, "h": 2}
    texts = [t for t, n in groups.items() for _ in range(n * scale)]
    texts += [f"single {i}" for i in range(120 * scale - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    where = defaultdict(Counter)
    for r in sharding.assign_shards(docs, 12).collect():
        where[r.text_crc32][r.shard] += 1
    assert {t: len(where[zlib.crc32(t.encode())]) for t in groups} == {t: 3 if t == "a" else 1 for t in groups}
    assert set(sum(where.values(), Counter()).values()) == {10 * scale}


def test_fewer_rows_than_shards_and_none(spark):
    docs = corpus(spark, False).limit(5)
    out = sharding.assign_shards(docs, 12).collect()
    assert len({r.shard for r in out}) == 5 and {r.slot for r in out} == {0}
    assert sharding.assign_shards(docs.where("false"), 12).count() == 0
