"""Cutting repeated passages, against a brute-force search over every string."""

from __future__ import annotations

import random

import pytest

from millrace.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(rows, least):
    """Bytes of each row that no earlier string of ``least`` bytes covers; rows are in document order."""
    seen, out = set(), []
    for _, text in rows:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for a in range(len(data) - least + 1):
            string = data[a:a + least]
            if string in seen:
                cut[a:a + least] = b"\1" * least
            seen.add(string)
        out.append(bytes(b for b, c in zip(data, cut) if not c))
    return out


def corpus():
    """Made-up texts with copies, shared and inner passages, runs of one letter and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(6)]
    rows = []
    for _ in range(90):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages)[rng.randint(0, 30):], " ".join(word() for _ in range(rng.randint(0, 9)))]
        rows.append(" ".join(parts))
    rows += [rows[3], rows[3], rows[5] + "x", "y" + rows[5], "z" * 450, "z" * 220, "ab" * 200, "", None, "short",
             "short", passages[0], passages[0][:99], passages[0] * 3, "\0" * 150 + passages[1], "\0" * 130]
    near = passages[2].split()
    for k in range(25):
        rows.append(" ".join(near[:k] + [word()] + near[k + 1:]))
    rng.shuffle(rows)
    return [(i * 3 - 40, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("wide", [50_000, 3])
@pytest.mark.parametrize("parts", [1, 7])
def test_cuts_match_brute_force(spark, monkeypatch, wide, parts):
    monkeypatch.setattr(repeats, "WIDE", wide)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "own column") for i, t in rows], SCHEMA).repartition(parts)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for (i, text), kept in zip(rows, brute_force(rows, 100)):
        assert bytes(got[i].kept) == kept, i
        data = (text or "").encode()
        assert got[i].n_bytes == len(data)
        spans = [(s.start, s.end) for s in got[i].removed]
        assert all(a < b for a, b in spans) and all(x[1] < y[0] for x, y in zip(spans, spans[1:]))
        assert len(kept) == len(data) - sum(b - a for a, b in spans)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, text, ""), (5, text, ""), (None, "ü" + text, ""), (9, text, "")], SCHEMA)
    got = sorted((r.doc_id is not None, r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    # The null id comes first and keeps all; the others repeat it.
    assert got == [(False, 0, len(text) + 2), (True, 5, 0), (True, 5, 0), (True, 9, 0)]
    alone = docs.where("doc_id = 5")
    assert [len(r.kept) for r in repeats.remove_repeats(alone).collect()] == [len(text)] * 2
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_maximal_repeats_lists_every_member_once_per_extension():
    """xabcy, xabcz and wabcy around the anchor 'abc' plus padding: three different extensions."""
    texts = sorted([(b"abc" * 8 + b"y" * 8, b"x"), (b"abc" * 8 + b"z" * 8, b"x"), (b"abc" * 8 + b"y" * 8, b"w")])
    after = [next((i for i, (a, b) in enumerate(zip(x[0], y[0])) if a != b), 32) for x, y in zip(texts, texts[1:])]
    before = [x[1][0] for x in texts]
    found = {(left, right, tuple(sorted(m))) for left, right, m in repeats.maximal_repeats(after, before, 1, 24)}
    assert found == {(0, 32, (0, 1)), (0, 24, (0, 1, 2)), (1, 24, (1, 2))}
