"""Document counts against a plain Python count, and thresholds that follow their group."""

from __future__ import annotations

import random
import re
from collections import Counter

from millrace.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    # Made-up texts over a small alphabet, so that words, runs and lines repeat.
    pieces = ["a", "bé", "#x", "日本", " ", " ", "\n", "\t", "\r\n", "\x0b", " ", "&&", "a b a", "\n\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "\n", "a\n", "\na", "a\na", "a a a a", " ", "x" * 5000, "w " * 3000]
    docs = spark.createDataFrame([(i % 250, t, None, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = Counter(tuple(r[c] for c in ("id", *quality.COUNTS)) for r in quality.document_counts(docs).collect())
    assert got == Counter((i % 250, *plain_counts(t)) for i, t in enumerate(texts))


def test_quantiles_of_merged_sketches(spark):
    rng = random.Random(5)
    rows = [(lang, source, rng.randint(1, 40), rng.randint(1, 400)) for lang in "ab" for source in "xyz" for _ in range(200)]
    counts = spark.createDataFrame([(a, b, n, c, 0, 1, 0, 0) for a, b, n, c in rows],
                                   "lang string, source string, " + ", ".join(f"{c} long" for c in quality.COUNTS))
    got = {(r.lang, r.measure): (r.n, r.mid) for r in quality.quantiles(quality.sketches(counts), ["lang"], {"mid": 0.5}).collect()}
    for lang in "ab":
        exact = sorted(c / n for a, _, n, c in rows if a == lang)
        n, mid = got[lang, "word_length"]
        assert n == 600 and abs(mid / exact[299] - 1) <= quality.PRECISION
        assert got[lang, "symbol_share"] == (600, 0.0)


def test_fences_follow_the_group(spark):
    rng = random.Random(9)
    prose = lambda k, mark: " ".join(f"w{rng.randint(0, 9999)}{mark if i % k == 0 else ''}" for i in range(120))
    rows = [(i, prose(1000, ""), "en", "plain") for i in range(250)] + [(i, prose(3, "#"), "en", "code") for i in range(300, 550)]
    rows += [(900, prose(3, "#"), "en", "plain"), (901, prose(1, "#$%&"), "en", "code"), (902, "few words", None, None),
             (903, None, None, "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id for r in quality.judge(docs).where("not kept").collect()}
    assert out == {900, 901, 902, 903}
    assert quality.judge(docs.where("false")).count() == 0
