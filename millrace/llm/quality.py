"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits news prose rejects tables, and one that suits German
misjudges French.  Here every measure's distribution is sketched per language
and source, and a document fails only where it stands far outside its own
group.  A sketch counts values in logarithmic buckets, so its quantiles are
within ``PRECISION`` of the true value, sketches merge by adding counts, and
reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.llm.buffers import SpanHashes, Texts, counted, mixed, slices, small_batches, windows
from millrace.session import materialize

#: Relative width of a sketch bucket.
PRECISION = 0.02
#: Documents at which a group's own quantiles weigh as much as those of the wider group around it.
EVEN_WEIGHT = 200
#: Measures with the least spread that counts as ordinary variation.
MEASURES = {"word_length": 0.5, "symbol_share": 0.02, "duplicate_line_share": 0.1, "repeat_share": 0.12}
#: Spreads beyond the upper quartile at which a document fails.
FENCE = 4.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _by_document(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))


def _lines(t: Texts, spans: SpanHashes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier line, per document."""
    starts = np.unique(np.concatenate([t.offsets[:-1], np.flatnonzero(t.data == 10) + 1]))
    starts = starts[starts < len(t.data)]
    if not len(starts):
        return np.zeros(n, np.int64), np.zeros(n, np.int64)
    edges = np.append(starts, len(t.data))
    filled = counted(t.in_word, edges) > 0
    starts, ends = starts[filled], edges[1:][filled]
    ends = ends - (t.data[ends - 1] == 10)
    owner = np.searchsorted(t.offsets, starts, "right") - 1
    first = np.unique(_by_document(spans.of(starts, ends), owner), return_index=True)[1]
    lines = np.bincount(owner, minlength=n)
    return lines, lines - np.bincount(owner[first], minlength=n)


def _repeated_words(t: Texts, spans: SpanHashes, n: int) -> np.ndarray:
    """Words inside three-word runs that their document has twice or more."""
    hashes, at = windows(spans.of(t.starts, t.ends), t.first, 3)
    owner = t.word_owner()
    _, which, times = np.unique(_by_document(hashes, owner[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(owner), bool)
    again = at[times[which] > 1]
    for k in range(3):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=n)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            n = part.num_rows
            t = Texts.of(part.column("text"))
            spans = SpanHashes(t.data)
            lines, again = _lines(t, spans, n)
            values = [
                t.n_words, counted(t.in_word & ((t.data & 0xC0) != 0x80), t.offsets), counted(_SYMBOL[t.data], t.offsets),
                lines, again, _repeated_words(t, spans, n)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("lang"), part.column("source"), *(pa.array(v, pa.int64()) for v in values)],
                ["id", "lang", "source", *COUNTS])


def document_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Per row: id, lang, source and the counts that the rules use.

    Words are runs of characters other than ASCII white space.  ``word_chars``
    are characters in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier
    line, ``n_repeat_words`` the words in three-word runs found twice or more
    in the text.  A null text counts as empty.
    """
    rows = small_batches(docs).select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{lang_column}`").cast("string").alias("lang"),
        F.col(f"`{source_column}`").cast("string").alias("source"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_counts, f"id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def measures() -> dict[str, Column]:
    """The compared measures as expressions over the counts."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "n_words"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")}


def sketches(counts: DataFrame) -> DataFrame:
    """Mergeable quantile sketches: documents per lang, source, measure and logarithmic bucket."""
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(1 + PRECISION)))).cast("int")
    return (counts.select("lang", "source", F.explode(F.create_map(
        *(x for name, value in measures().items() for x in (F.lit(name), value)))).alias("measure", "value"))
        .groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count("*").alias("n")))


def quantiles(sketch: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """Quantiles of merged sketches: one row per ``keys`` and measure, and the number of documents ``n``."""
    group = Window.partitionBy(*keys, "measure")
    upto = group.orderBy(F.col("bucket").asc_nulls_first())
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise(
        F.pow(F.lit(1 + PRECISION), F.col("bucket")) * 2 / (2 + PRECISION))
    merged = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    return (merged.withColumn("upto", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(group))
            .groupBy(*keys, "measure").agg(F.max("total").alias("n"), *(
                F.min(F.when(F.col("upto") >= F.col("total") * share, value)).alias(name)
                for name, share in shares.items())))


def fences(sketch: DataFrame) -> DataFrame:
    """The highest accepted value of each measure, one row per lang and source.

    Quantiles of a few documents say little, so a group's are averaged with its
    language's, and those with all documents'.  The weight of the smaller group grows with
    its size; no number of documents changes a threshold abruptly.
    """
    shares = {"mid": 0.5, "high": 0.75}
    own = quantiles(sketch, ["lang", "source"], shares)
    by_lang = quantiles(sketch, ["lang"], shares).select(
        F.col("lang").alias("l"), F.col("measure").alias("m"), *(F.col(c).alias(f"lang_{c}") for c in ("n", *shares)))
    overall = quantiles(sketch, [], shares).select(
        F.col("measure").alias("o"), *(F.col(c).alias(f"all_{c}") for c in shares))
    joined = (own.join(by_lang, own.lang.eqNullSafe(F.col("l")) & (own.measure == F.col("m")))
              .join(overall, F.col("measure") == F.col("o")))
    own_weight, lang_weight = (F.col(n) / (F.col(n) + EVEN_WEIGHT) for n in ("n", "lang_n"))
    wider = lambda c: lang_weight * F.col(f"lang_{c}") + (1 - lang_weight) * F.col(f"all_{c}")
    pick = lambda c: own_weight * F.col(c) + (1 - own_weight) * wider(c)
    least = F.create_map(*(x for name, value in MEASURES.items() for x in (F.lit(name), F.lit(value))))
    fence = pick("high") + FENCE * F.greatest(pick("high") - pick("mid"), least[F.col("measure")])
    return joined.groupBy("lang", "source").agg(*(
        F.max(F.when(F.col("measure") == name, fence)).alias(f"most_{name}") for name in MEASURES))


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Whether each document passes, with the counts behind the verdict.

    Returns one row per input row: the id, the counts of ``document_counts``,
    ``base_failed`` (under 50 words, or over half of the words in repeated
    three-word runs) and ``kept``.  A document is kept if it passes those two
    rules and none of its measures lies beyond its group's fence.  Null
    languages and sources form groups of their own; rows with equal ids are
    judged one by one; other columns are not read.
    """
    counts = materialize(document_counts(docs, id_column, text_column, lang_column, source_column))
    limits = fences(sketches(counts)).withColumnsRenamed({"lang": "l", "source": "s"})
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    inside = F.lit(True)
    for name, value in measures().items():
        inside = inside & (value <= F.col(f"most_{name}"))
    return (counts.join(limits, counts.lang.eqNullSafe(F.col("l")) & counts.source.eqNullSafe(F.col("s")), "left")
            .select(F.col("id").alias(id_column), *COUNTS, base.alias("base_failed"), (~base & inside).alias("kept")))
