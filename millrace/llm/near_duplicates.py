"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning.

Two texts are linked if they share at least ``threshold`` of their distinct
runs of five words.

1. Equal texts count as one from the start.
2. MinHash values in bands bring candidates together: every text of a band's
   bucket belongs to the bucket's first text, texts with a first text in common
   are tied, and tied texts form clusters.
   All pairs that share a bucket are inside one cluster.
3. A task compares the pairs of a cluster.  It looks at MinHash values a few
   at a time; after each step the binomial posterior says how likely a pair
   still reaches the threshold, and hopeless pairs are dropped.  The similarity of the
   others is counted exactly.
4. A cluster too large for a task is cut into blocks, and each pair of blocks
   is compared in a task of its own.  Tasks return the number of links of each
   text and one tie to its group, never the pairs.

Pairs at the very threshold share no bucket with a chance of 6 in 100,000; for
more similar pairs the chance falls quickly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millrace.llm.buffers import SpanHashes, Texts, mixed, slices, small_batches, windows
from millrace.llm.components import components
from millrace.llm.groups import starts, whole_groups
from millrace.session import materialize

BANDS, ROWS = 32, 6
#: Texts of a cluster that one block holds.
BLOCK = 1_500
#: MinHash values compared between two looks at the posterior, and the most compared.
STEP, STEPS = 32, 4
TOLERANCE = 1e-7
_FACTORS = np.random.default_rng(20250102).integers(1, 1 << 31, max(BANDS * ROWS, STEP * STEPS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(t: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin.

    A text with fewer words has one run with all of them, one without words none.
    """
    words = SpanHashes(t.data).of(t.starts, t.ends)
    found, at = windows(words, t.first, width)
    owner = np.searchsorted(t.first, at, "right") - 1
    n = t.n_words
    for size in range(1, width):
        short = np.flatnonzero(n == size)
        if len(short):
            value = np.full(len(short), size, np.uint64)
            for k in range(size):
                value = mixed(value * np.uint64(31) + words[t.first[short] + k])
            found, owner = np.concatenate([found, value]), np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return found[order], np.searchsorted(owner[order], np.arange(len(n) + 1))


def min_hashes(found: np.ndarray, first: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One MinHash value per set and factor; every set has a member."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * f, first[:-1]) for f in factors], 1)


def _bands(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, first = shingles(Texts.of(part.column("text")), width)
                filled = np.flatnonzero(np.diff(first))
                bands = np.zeros((len(filled), BANDS), np.uint64)
                if len(filled):
                    values = min_hashes(found, np.append(first[filled], len(found)), _FACTORS[:BANDS * ROWS]).astype(np.uint64)
                    bands += np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, k::ROWS])
                edges = np.zeros(part.num_rows + 1, np.int32)
                edges[filled + 1] = BANDS
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("key"),
                    pa.ListArray.from_arrays(np.cumsum(edges, dtype=np.int32), pa.array(bands.ravel().view(np.int64)))], ["id", "key", "bands"])
    return run


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For each step, the matches with which a pair may still reach the threshold.

    With a uniform prior, m of n equal values leave the probability
    P(Binomial(n + 1, threshold) <= m) that the similarity reaches it.
    """
    out = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def candidates(found: np.ndarray, first: np.ndarray, split: int, wanted: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs (rows before ``split`` with those from it) survive the incremental comparison."""
    alive, matches = wanted.copy(), np.zeros(wanted.shape, np.int16)
    for step, needed in enumerate(least):
        values = min_hashes(found, first, _FACTORS[step * STEP:(step + 1) * STEP])
        a, b = values[:split], values[split:]
        if alive.size <= 4096:
            matches += (a[:, None] == b).sum(2, dtype=np.int16)
        else:
            for k in range(STEP):
                matches += a[:, k, None] == b[:, k]
        alive &= matches >= needed
        if not alive.any():
            break
    return alive


def shared(found: np.ndarray, first: np.ndarray, split: int) -> np.ndarray:
    """How many members each pair of sets has in common; every set's members are distinct."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, column = np.unique(found, return_inverse=True)
    often = np.bincount(column) > 1
    column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    n, width = len(first) - 1, int(often.sum())
    counts = np.zeros((split, n - split), np.float32)
    step = max(256, (4 << 20) // max(n, 1))
    for low in range(0, width, step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((n, min(step, width - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        counts += has[:split] @ has[split:].T
    return counts


def _compare(threshold: float):
    least = least_matches(threshold)

    def links(sets: list[np.ndarray], side: np.ndarray, one: bool) -> np.ndarray:
        """The linked pairs of a group as a symmetric matrix."""
        n = len(sets)
        # In a group of one block its texts stand on both sides, and each pair once above the diagonal.
        both = [*range(n), *range(n)] if one else [*np.flatnonzero(side == 0), *np.flatnonzero(side == 1)]
        split = n if one else int((side == 0).sum())
        wanted = np.triu(np.ones((n, n), bool), 1) if one else np.ones((split, n - split), bool)
        out = np.zeros((n, n), bool)
        if not wanted.any():
            return out
        found = np.concatenate([sets[i] for i in both])
        first = np.cumsum([0, *(len(sets[i]) for i in both)])
        alive = candidates(found, first, split, wanted, least)
        if alive.any():
            rows, columns = alive.any(1), alive.any(0)
            use = np.concatenate([rows, columns])
            keep = np.repeat(use, np.diff(first))
            sizes = np.diff(first)
            edges = np.cumsum([0, *sizes[use]])
            common = shared(found[keep], edges, int(rows.sum()))
            union = sizes[:split][rows][:, None] + sizes[split:][columns] - common
            a, b = np.nonzero(alive[np.ix_(rows, columns)] & (common >= threshold * union - 1e-6))
            both = np.array(both)
            a, b = both[:split][rows][a], both[split:][columns][b]
            out[a, b] = out[b, a] = True
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["task"], rows=2_000):
            key, blocks = table.column("key").to_pylist(), table.column("blocks").to_numpy()
            side, weight = table.column("side").to_numpy(), table.column("copies").to_numpy()
            one = table.column("one").to_numpy(zero_copy_only=False)
            data = table.column("shingles").to_pylist()
            edges = [*starts(table, ["task"]).tolist(), table.num_rows]
            out = []
            for a, b in zip(edges, edges[1:]):
                matrix = links([np.frombuffer(x, np.uint64) for x in data[a:b]], side[a:b], bool(one[a]))
                label = np.arange(b - a)
                matrix_or_self = matrix | np.eye(b - a, dtype=bool)
                while True:
                    low = np.where(matrix_or_self, label, b - a).min(1)
                    low = np.minimum(low, low[low])
                    if (low == label).all():
                        break
                    label = low
                linked = np.flatnonzero(matrix.any(1))
                total = matrix @ weight[a:b].astype(np.int64)
                out += [(key[a + i], int(total[i]), key[a + label[i]], int(blocks[a])) for i in linked.tolist()]
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.binary(), pa.int32()))],
                ["key", "links", "root", "blocks"])
    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, first = shingles(Texts.of(part.column("text")), width)
                sets = [np.unique(found[a:b]).tobytes() for a, b in zip(first.tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("key", "copies", "cluster", "blocks")), pa.array(sets, pa.binary())],
                    ["key", "copies", "cluster", "blocks", "shingles"])
    return run


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    return small_batches(docs).select(F.col(f"`{id_column}`").alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"))


def text_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                 width: int = 5) -> DataFrame:
    """One row per distinct text: ``key`` (its MD5), ``copies``, ``first_id``, ``links`` and ``class_id``.

    ``links`` counts the documents linked to one with this text, its other
    copies included.  Texts linked directly or through others share a class,
    named by its smallest id.
    """
    rows = _keyed(docs, id_column, text_column)
    kind = rows.schema["id"].dataType.simpleString()
    texts = materialize(rows.mapInArrow(_bands(width), f"id {kind}, key binary, bands array<long>").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.any_value("bands").alias("bands")))

    banded = texts.select("key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Tying a text and all its hubs to the smallest hub joins the same texts as tying it to each hub, with fewer ties.
    met = banded.join(hubs, "band").groupBy("key").agg(F.min("hub").alias("b"), F.collect_set("hub").alias("hubs"))
    ties = met.select(F.explode(F.array_union(F.array("key"), "hubs")).alias("a"), "b").where("a != b")
    clusters = components(materialize(ties.distinct()))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").join(texts.drop("bands"), F.col("node") == F.col("key")).select(
        "key", "copies", "first_id", F.col("component").alias("cluster"), "blocks")

    same = members.withColumnsRenamed({"key": "k", "first_id": "f"})
    sets = rows.join(same, (F.col("key") == F.col("k")) & F.col("id").eqNullSafe(F.col("f"))).select(
        "key", "copies", "cluster", "blocks", "text").mapInArrow(
        _shingle_sets(width), "key binary, copies long, cluster binary, blocks int, shingles binary")
    own, other = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "copies", "blocks", "shingles", F.xxhash64("cluster", F.least("own", other), F.greatest("own", other)).alias("task"),
                     (F.col("own") > other).cast("int").alias("side"), (F.col("own") == other).alias("one")))
    found = materialize(dealt.repartition("task").sortWithinPartitions("task", "key").mapInArrow(
        _compare(threshold), "key binary, links long, root binary, blocks int"))
    # Where a cluster was cut into blocks, its groups still have to be joined across them.
    cut = found.where("blocks > 1 and key != root").select(F.col("key").alias("a"), F.col("root").alias("b"))
    roots = found.where("blocks = 1").select(F.col("key").alias("node"), F.col("root").alias("component"))
    if not cut.isEmpty():
        roots = roots.unionByName(components(cut))
    links = found.groupBy(F.col("key").alias("l")).agg(F.sum("links").alias("others"))
    joined = (texts.drop("bands").join(links, F.col("key") == F.col("l"), "left").drop("l")
              .join(roots, F.col("key") == F.col("node"), "left").withColumn("root", F.coalesce("component", "key")))
    joined = materialize(joined.select("key", "copies", "first_id", "root", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    names = joined.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return joined.join(names, "root").select("key", "copies", "first_id", "links", "class_id", "root")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                    width: int = 5) -> DataFrame:
    """One row per input row: the id, ``class_id`` (the smallest id of its class) and ``n_links``.

    Words are runs of characters other than ASCII white space.  A text of fewer
    than ``width`` words has one n-gram with all of them.  Null texts are
    empty, and equal texts are always linked, empty ones too.  Null ids name
    a class only if it has no other.  Other columns are not read.
    """
    classes = text_classes(docs, id_column, text_column, threshold, width).select("key", "class_id", F.col("links").alias("n_links"))
    return _keyed(docs, id_column, text_column).drop("text").join(classes, "key").select(
        F.col("id").alias(id_column), "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                         width: int = 5) -> DataFrame:
    """One row of each class, with all of its columns: that with the smallest id, null ids last."""
    classes = text_classes(docs, id_column, text_column, threshold, width)
    order = F.struct(F.col("first_id").isNull(), "first_id", "key")
    kept = classes.groupBy("root").agg(F.min_by(F.struct("key", "first_id"), order).alias("kept")).select(
        "kept.key", F.col("kept.first_id").alias("id"))
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    # The rows travel as one column, so none of theirs can clash with others.
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text.cast("binary"))).alias("own_key"), F.col(f"`{id_column}`").alias("own_id"))
    out = rows.join(kept, (F.col("own_key") == F.col("key")) & F.col("own_id").eqNullSafe(F.col("id")))
    return out.dropDuplicates(["own_key"]).select("row.*")
