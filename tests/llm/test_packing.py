"""Token pieces against the tokenizer itself, and packings against their capacities and the least possible number."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from millrace.llm import numbering, packing
from millrace.llm.packing import Capacity


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_join_to_the_tokenizers_ids(spark, tokenizer):
    from tokenizers import Tokenizer
    rng = random.Random(2)
    # Made-up texts with marks, digits, accents in two forms, odd white space and a control token's name.
    parts = ["It's", "don't", " ", "  ", "\n", "\t", "naïve", "naïve", "ΣΑΣ", "12345", "日本語", "a" * 70, "<|endoftext|>",
             "!!!", "x.y", "End.", "so,", "é.", "'s.", "A.,", ".", " ", " ", "́", "😀", "İ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [t.replace("<|", "") for t in texts]
    texts += [None, "", " ", "word " * 5000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(300)
    got = defaultdict(list)
    for r in packing.token_pieces(docs, tokenizer, limit=64).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.length, r.start, r.piece) == (len(ids), len(got[r.doc_id]), len(got[r.doc_id]) // 64)
        got[r.doc_id] += ids
    whole = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        assert got[i] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [Capacity(), Capacity(2048, 6, 1_500_000)])
def test_packing_holds_every_capacity(spark, monkeypatch, rule, capacity):
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 300)
    rng = random.Random(4)
    lengths = [min(1200, int(rng.expovariate(1 / 300)) + 1) for _ in range(3000)] + [17] * 900
    rows = spark.createDataFrame([(i, n, 5) for i, n in enumerate(lengths)], "doc_id long, length long, offset int")
    out = packing.pack(rows, ["doc_id"], capacity, rule)
    assert out.columns == ["doc_id", "length", "sequence_id", "offset"]
    sequences = defaultdict(list)
    for r in out.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == len(lengths)
    for items in sequences.values():
        items.sort()
        assert [o for o, _ in items] == np.cumsum([0, *(n for _, n in items)])[:-1].tolist()
        assert sum(n for _, n in items) <= capacity.tokens and len(items) <= capacity.documents
        assert sum(n * n for _, n in items) <= capacity.attention
    least = max(sum(lengths) / capacity.tokens, len(lengths) / capacity.documents, sum(n * n for n in lengths) / capacity.attention)
    assert len(sequences) <= least * (1.01 if rule == "norm" and capacity == Capacity() else 1.2) + 1


def test_empty_and_oversized(spark):
    rows = spark.createDataFrame([(1, 3000)], "doc_id long, length long")
    assert packing.pack(rows.where("false"), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        packing.pack(rows, ["doc_id"])


def test_numbers_are_gapless_in_hot_groups(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id % 7) AS g")
    got = defaultdict(list)
    for r in numbering.numbered(rows, ["g"], ["id"], "n", per_task=400).collect():
        got[r.g].append(r.n)
    assert all(sorted(v) == list(range(len(v))) for v in got.values())
