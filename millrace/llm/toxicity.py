"""A toxicity classifier that doesn't hold a mentioned group against a text.

Texts that attack a group name it, so a plain classifier learns the group's
name as a sign of toxicity and then rejects neutral mentions.  Training
therefore also looks at counterfactuals: each identity term in a labelled text
is swapped for the others of its kind, and any change of the score is
penalised.

The model is a logistic regression over the shares of words and word
beginnings in a text, so a long text is judged by how much of it is toxic, and
inflected or compound forms are recognised.  It is fitted on at most ``sample``
labelled texts; everything is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.buffers import SpanHashes, Texts, mixed, slices, small_batches
from millrace.session import materialize

#: Groups of interchangeable identity terms, each with a neutral word.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
     "immigrants", "refugees", "foreigners", "lesbians", "gays"),
    ("human", "female", "male", "muslim", "christian", "jewish", "hindu", "buddhist", "black", "white", "asian",
     "african", "latino", "gay", "lesbian", "bisexual", "transgender", "straight", "disabled", "blind", "deaf", "old"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "schwule"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés", "homosexuels"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "refugiados", "homosexuales"),
)
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 8)
#: Words added to each text's length, so that one odd word doesn't decide a short text.
DAMPING = 20
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:48] = 32
_FOLDED[58:65] = _FOLDED[91:97] = _FOLDED[123:128] = 32
_FOLDED[65:91] += 32


@dataclass(frozen=True)
class Model:
    """Feature buckets with their weights, and the score of a text without any of them."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words (words by kinds of feature), each word's text, and words per text."""
    t = Texts.of(column, _FOLDED)
    spans = SpanHashes(t.data)
    ends = [t.ends, *(np.minimum(t.starts + k, t.ends) for k in PREFIXES)]
    found = np.stack([spans.of(t.starts, e) + np.uint64(k) for k, e in enumerate(ends)], 1)
    return (mixed(found) % np.uint64(BUCKETS)).astype(np.int32), t.word_owner(), t.n_words


def _document_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and share of every feature of some texts."""
    buckets, owner, n = _features(column)
    keys, times = np.unique(owner[:, None] * BUCKETS + buckets, return_counts=True)
    doc = keys // BUCKETS
    return doc, (keys % BUCKETS).astype(np.int32), 100 * times / (n[doc] + DAMPING)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of this partition have each feature."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            doc, bucket, _ = _document_features(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[doc]
            for label in (0, 1):
                counts[label] += np.bincount(bucket[toxic == label], minlength=BUCKETS)
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[1][used]), pa.array(counts[0][used])], ["bucket", "toxic", "other"])


def _rows(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                doc, bucket, share = _document_features(part.column("text"))
                at = np.minimum(np.searchsorted(wanted, bucket), len(wanted) - 1)
                hit = wanted[at] == bucket
                edges = np.searchsorted(doc[hit], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("toxic"), pa.ListArray.from_arrays(edges, pa.array(at[hit].astype(np.int32))),
                    pa.ListArray.from_arrays(edges, pa.array(share[hit].astype(np.float32)))], ["toxic", "at", "share"])
    return run


def _swaps(groups, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ordered pair of terms of one kind: the first term's bucket, and both terms' features as 0/1 rows."""
    terms = [t for g in groups for t in g]
    buckets = _features(pa.array(terms, pa.string()))[0] if terms else np.zeros((0, 1 + len(PREFIXES)), np.int32)
    rows = np.zeros((len(terms), len(wanted)), np.float32)
    for i, own in enumerate(buckets):
        rows[i, np.flatnonzero(np.isin(wanted, own))] = 1
    place, pairs = 0, []
    for group in groups:
        own = range(place, place + len(group))
        pairs += [(a, b) for a in own for b in own if a != b]
        place += len(group)
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return buckets[a, 0], rows[a], rows[b]


def train(toxic: np.ndarray, first: np.ndarray, at: np.ndarray, share: np.ndarray, class_weight: np.ndarray,
          n_features: int, swaps: np.ndarray, swap_weight: np.ndarray, penalty: float, ridge: float = 2e-4,
          steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, their size, and score changes under swaps.

    ``first``, ``at`` and ``share`` hold the texts' features row by row.  Each
    row of ``swaps`` is a change of features that ought to change nothing.
    """
    rows = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(first))
    # The same entries once more by feature, so that both sums run over neighbours in memory.
    order = np.argsort(at, kind="stable")
    by_row, rows, by_feature = share, rows[order], share[order]
    del order
    filled, starts = np.flatnonzero(np.diff(first)), np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n_features))])
    used = np.flatnonzero(np.diff(starts))
    starts = starts[used]

    def sums(size: int, where: np.ndarray, values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        if len(edges):
            out[where] = np.add.reduceat(values, edges, dtype=np.float64)
        return out

    weight = np.where(toxic == 1, class_weight[1], class_weight[0])
    weight = weight / weight.sum()
    w, speed, bias, bias_speed = np.zeros(n_features), np.zeros(n_features), 0.0, 0.0
    size = np.sqrt(sums(n_features, used, weight.astype(np.float32)[rows] * by_feature ** 2, starts) + ridge)
    for _ in range(steps):
        logit = sums(len(toxic), filled, w.astype(np.float32)[at] * by_row, first[filled]) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic) * weight
        slope = sums(n_features, used, error.astype(np.float32)[rows] * by_feature, starts) + ridge * w
        if len(swaps):
            slope += penalty * ((swaps @ w) * swap_weight) @ swaps
        speed = 0.9 * speed - 0.5 * slope / (size * size.max() + penalty * (swap_weight @ swaps ** 2 if len(swaps) else 0))
        w = w + speed
        bias_speed = 0.9 * bias_speed - 0.5 * error.sum()
        bias += bias_speed
    return w, bias


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", sample: int = 20_000, features: int = 4_000, penalty: float = 1.0,
        groups=IDENTITY_TERMS) -> Model:
    """Fit the classifier on documents that have a label (1 toxic, 0 not).

    Up to half of ``sample`` labelled rows of each class are used, chosen by a
    hash of their id, and weighted to the classes' true sizes.  Labels that
    are null or lack a document are ignored.  Without a labelled document of
    each class every text scores the share of toxic labels (0.5 without any).
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)")
    total = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample // 2) for c in (0, 1)]
    texts = materialize(
        small_batches(docs).select(F.col(f"`{id_column}`").alias("id"), _prepared(F.col(f"`{text_column}`")).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "toxic"))

    seen = texts.groupBy("toxic").count().collect()
    n = np.array([sum(r["count"] for r in seen if r["toxic"] == c) for c in (0, 1)], float)
    if not n.all():
        share = total.get(1, 0) / max(1, sum(total.values())) if total else 0.5
        share = min(max(share, 0.001), 0.999)
        return Model(np.zeros(0, np.int32), np.zeros(0), float(np.log(share / (1 - share))))
    counts = texts.mapInArrow(_class_counts, "bucket long, toxic long, other long").groupBy("bucket").agg(
        F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    odds = F.log((F.col("a") + 0.5) / (F.col("b") + 0.5) * float((n[0] + 1) / (n[1] + 1)))
    gain = F.abs(odds) * F.greatest(F.col("a") / float(n[1]), F.col("b") / float(n[0]))
    best = counts.where("a + b > 1").orderBy(gain.desc(), "bucket").limit(features).select("bucket").collect()
    wanted = np.unique(np.array([r["bucket"] for r in best] or [0], np.int32))

    table = texts.mapInArrow(_rows(wanted), "toxic int, at array<int>, share array<float>").toArrow()
    toxic, at, share = (table.column(c).combine_chunks() for c in ("toxic", "at", "share"))
    del table
    first = np.concatenate([[0], np.cumsum(at.value_lengths().to_numpy())])
    # Millions of entries: feature numbers take two bytes where they fit.
    toxic, at, share = toxic.to_numpy(), at.flatten().to_numpy().astype(np.min_scalar_type(len(wanted))), share.flatten().to_numpy()
    term, before, after = _swaps(groups, wanted)
    # A term's squared shares over all texts say how much its swaps change.
    mass = np.bincount(at, share ** 2, len(wanted)) / len(toxic)
    place = np.minimum(np.searchsorted(wanted, term), len(wanted) - 1)
    swap_weight = np.where(wanted[place] == term, mass[place], 0)
    used = swap_weight > 0
    weights, bias = train(toxic, first, at, share, np.array([total[0], total[1]]) / n,
                          len(wanted), (after - before)[used], swap_weight[used], penalty)
    return Model(wanted, weights, bias)


def _prepared(text: Column) -> Column:
    return F.lower(F.coalesce(text.cast("string"), F.lit("")))


def scorer(model: Model) -> Callable[[Column], Column]:
    """A column function from a text to its toxicity, 0 to 1; a null text scores as an empty one."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        weights = np.zeros(BUCKETS, np.float32)
        weights[model.buckets] = model.weights
        out = []
        for part in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text"):
            buckets, owner, n = _features(part.column("text"))
            total = np.bincount(owner, weights[buckets].sum(1), part.num_rows)
            out.append(1 / (1 + np.exp(-np.clip(100 * total / (n + DAMPING) + model.bias, -50, 50))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))
    return lambda text: score(_prepared(text))


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, with all of their columns, whose text scores under ``threshold``."""
    return small_batches(docs).where(scorer(model)(F.col(f"`{text_column}`")) < threshold)
