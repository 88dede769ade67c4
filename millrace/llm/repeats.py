"""Removal of long passages that stand earlier in the corpus, found with suffix arrays.

A passage of ``least`` bytes or more that occurs again anywhere, in another
document or further on in the same one, is cut out of every place but the
first.  Sorting every suffix of a corpus is out of reach, so the suffixes are
thinned without loss:

1. Every string of ``least`` bytes holds an *anchor*: the ``ANCHOR`` bytes in
   it with the smallest hash.  Equal strings have their anchor at the same
   place, so two places can only match where their anchors are equal.  About
   one byte in forty starts an anchor.
2. The *context* of an anchor is all text that a string with that anchor can
   reach.  A context seen before is a repeat as a whole.  Of each context the
   first place goes on, if other contexts share its anchor.
3. Spark sorts these places by anchor and following text, which is the suffix
   array of the anchors.  A stack scan over the common prefix lengths walks
   its interval tree; within an interval the preceding texts, sorted in turn,
   show where the left extensions differ.  Each such group is a maximal
   repeat with all of its occurrences, and all but the first are cut.

Groups of copies do not gather in one task: each Arrow batch sends on one
place for each context, and an anchor with more than ``WIDE`` contexts is
split by the exact strings around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.llm.buffers import mixed, slices, small_batches, utf8
from millrace.llm.groups import whole_groups
from millrace.session import materialize

ANCHOR = 24
#: Contexts of one anchor that one task compares; beyond, each string is a group of its own.
WIDE = 50_000
NO_ID = -(1 << 63)

_PLACES = "anchor long, context long, doc long, version int, start int, end int"
_CUTS = "doc long, version int, start int, end int"
_FACTORS = [np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    have = 1
    while have * 2 <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def _spread(data: np.ndarray, offsets: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ``gap`` zero bytes before, between and after them, and where each now starts."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] - offsets[0] + gap * np.arange(1, len(offsets))
    out = np.zeros(int(lengths.sum()) + gap * (len(lengths) + 1), np.uint8)
    for at, a, b in zip(starts.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        out[at:at + b - a] = data[a:b]
    return out, starts


def _anchors(column: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, context hash, row and start of every anchor of some texts."""
    data, offsets = utf8(column)
    text, starts = _spread(data, offsets, 2 * least)
    lengths = np.diff(offsets)
    width = least - ANCHOR + 1
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    n = len(text) - ANCHOR + 1
    value = words[:n] * _FACTORS[0]
    for i in range(8, ANCHOR, 8):
        value ^= words[i:i + n]
        value *= _FACTORS[i // 8]
        value ^= value >> np.uint64(32)
    lowest = _sliding(value, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == value)
    row = np.searchsorted(starts, at, "right") - 1
    inside = (row >= 0) & (at + ANCHOR <= starts[row] + lengths[row]) & (lengths[row] >= least)
    at, row = at[inside], row[inside]
    start = at - starts[row]
    before, after = np.minimum(start, width - 1), np.minimum(lengths[row] - start, least)
    context = (before * 1000 + after).astype(np.uint64)
    for k, i in enumerate([*range(-width + 1, least - 8, 8), least - 8]):
        context ^= words[at + i]
        context *= _FACTORS[k % 4]
        context ^= context >> np.uint64(31)
    return mixed(value[at]), context, row, start


def _places(least: int):
    """Per batch: the first place of each context, and the cuts already certain within the batch."""
    reach = least - ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            done = 0
            for part in slices(batch, "text"):
                anchor, context, row, start = _anchors(part.column("text"), least)
                parts.append((anchor, context, row + done, start))
                done += part.num_rows
            if not parts:
                continue
            anchor, context, row, start = (np.concatenate(x) for x in zip(*parts))
            doc = batch.column("doc").to_numpy(zero_copy_only=False)
            version = batch.column("version").to_numpy(zero_copy_only=False)
            size = np.diff(utf8(batch.column("text"))[1])
            rank = np.empty(len(doc), np.int64)
            rank[np.lexsort((version, doc))] = np.arange(len(doc))
            order = np.lexsort((start, rank[row], context, anchor))
            anchor, context, row, start = anchor[order], context[order], row[order], start[order]
            again = np.zeros(len(order), bool)
            again[1:] = (anchor[1:] == anchor[:-1]) & (context[1:] == context[:-1])
            # A row delivered twice is one document, not a repeat of itself.
            again[1:] &= ~((doc[row[1:]] == doc[row[:-1]]) & (version[row[1:]] == version[row[:-1]])
                           & (start[1:] == start[:-1]))
            base = np.concatenate([[0], np.cumsum(size + 1)])
            a = base[row[again]] + np.maximum(start[again] - reach, 0)
            b = base[row[again]] + np.minimum(start[again] + least, size[row[again]])
            by = np.argsort(a, kind="stable")
            a, b = a[by], np.maximum.accumulate(b[by]) if len(by) else b
            new = np.ones(len(a), bool)
            new[1:] = a[1:] > b[:-1]
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(a))[:len(heads)] - 1
            a, b = a[heads], b[tails]
            owner = np.searchsorted(base, a, "right") - 1
            known = mixed((a + 1).astype(np.uint64) * _FACTORS[1] + version[owner].astype(np.uint64))
            first = ~again
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([anchor[first], known]).view(np.int64)),
                pa.array(np.concatenate([context[first], np.zeros(len(a), np.uint64)]).view(np.int64)),
                pa.array(np.concatenate([doc[row[first]], doc[owner]])),
                pa.array(np.concatenate([version[row[first]], version[owner]]).astype(np.int32)),
                pa.array(np.concatenate([start[first], a - base[owner]]).astype(np.int32)),
                pa.array(np.concatenate([np.full(first.sum(), -1), b - base[owner]]).astype(np.int32)),
            ], names=["anchor", "context", "doc", "version", "start", "end"])
    return run


def _suffixes(least: int):
    """The texts before (reversed) and after the wanted anchors of each document, padded to full width.

    0xFF pads them, which no UTF-8 text holds.  For an anchor with too many
    contexts each string that holds it becomes a group of its own, and a batch
    sends on only the first place of each string.
    """
    reach = least - ANCHOR
    names = ["anchor", "after", "before", "doc", "version", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, strings = [], {}
            texts = batch.column("text").cast(pa.binary())
            doc, version = batch.column("doc").to_pylist(), batch.column("version").to_pylist()
            for i in range(batch.num_rows):
                text = texts[i].as_py()
                for place in batch.column("places")[i].as_py():
                    at = place["start"]
                    if place["wide"]:
                        for a in range(max(0, at - reach), min(at, len(text) - least) + 1):
                            strings.setdefault(text[a:a + least], set()).add((doc[i], version[i], a))
                        continue
                    rows.append((place["anchor"], text[at:at + least].ljust(least, b"\xff"),
                                 text[max(0, at - reach):at][::-1].ljust(reach, b"\xff"), doc[i], version[i], at, -1))
            for text, places in strings.items():
                (d, v, a), *more = sorted(places)
                rows.append((string_hash(text), text, b"\xff" * reach, d, v, a, -1))
                rows += [(string_hash(b"%d %d %d" % place), text, b"\xff" * reach, *place, place[2] + least)
                         for place in more]
            for at in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 20_000]), (
                        pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))], names)
    return run


def string_hash(text: bytes) -> int:
    """A signed 64-bit hash of one string."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The interval tree of sorted strings, leaves left out, children before parents.

    ``common[i]`` is the length that strings i and i + 1 share at their start.
    Yields (shared length, first, last + 1) of each interval that shares
    ``least`` or more and cannot be widened at that length.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        low = i
        while stack and stack[-1][0] > depth:
            shared, low = stack.pop()
            if shared >= least:
                yield shared, low, i + 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, low))


def maximal_repeats(after: list[int], before: list[int], reach: int, least: int) -> Iterator[tuple[int, int, list[int]]]:
    """Groups of suffixes that share ``least`` bytes or more around their anchor.

    ``after[i]`` is the length that suffixes i and i + 1 share; ``before`` has
    each suffix's preceding bytes, last first, as a number of ``reach`` bytes.
    Yields (bytes shared before, bytes shared after, all members); a group
    can't be extended to either side without losing a member.
    """
    for right, low, high in intervals(after, ANCHOR):
        need = least - right
        if high - low == 2:
            left = reach - ((before[low] ^ before[low + 1]).bit_length() + 7) // 8
            if left >= need:
                yield left, right, [low, low + 1]
            continue
        members = sorted(range(low, high), key=before.__getitem__)
        common = [reach - ((before[a] ^ before[b]).bit_length() + 7) // 8 for a, b in zip(members, members[1:])]
        for left, a, b in intervals(common, max(need, 0)):
            yield left, right, members[a:b]


def _cuts(least: int):
    """Per anchor: walks the interval tree and returns what to cut at each place that is not the first."""
    reach = least - ANCHOR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"]):
            n = table.num_rows
            anchor = table.column("anchor").to_numpy()
            after = np.frombuffer(b"".join(table.column("after").to_pylist()), np.uint8).reshape(n, least)
            differs = after[1:] != after[:-1]
            shared = np.where(differs.any(1), differs.argmax(1), least)
            shared[anchor[1:] != anchor[:-1]] = 0
            length = np.where((after == 255).any(1), (after == 255).argmax(1), least).tolist()
            before = table.column("before").to_pylist()
            padded = [reach - len(x.rstrip(b"\xff")) for x in before]
            before = [int.from_bytes(x, "big") for x in before]
            doc, version, start, end = (table.column(c).to_pylist() for c in ("doc", "version", "start", "end"))
            low, high = start[:], [max(s, e) for s, e in zip(start, end)]
            for left, right, members in maximal_repeats(shared.tolist(), before, reach, least):
                right = min(right, length[members[0]])
                left = min(left, reach - padded[members[0]])
                if left + right < least:
                    continue
                first = min((doc[i], version[i], start[i]) for i in members)
                for i in members:
                    if (doc[i], version[i], start[i]) != first:
                        low[i], high[i] = min(low[i], start[i] - left), max(high[i], start[i] + right)
            cut = [i for i in range(n) if high[i] > start[i]]
            yield pa.RecordBatch.from_arrays([
                pa.array([doc[i] for i in cut], pa.int64()), pa.array([version[i] for i in cut], pa.int32()),
                pa.array([low[i] for i in cut], pa.int32()), pa.array([high[i] for i in cut], pa.int32()),
            ], names=["doc", "version", "start", "end"])
    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping and touching cuts and returns what is left of each text."""
    for whole in batches:
        for batch in slices(whole, "text", 16 << 20):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            kept, removed = [], []
            for text, cuts in zip(texts, batch.column("cuts").to_pylist()):
                spans: list[list[int]] = []
                for cut in sorted((max(0, c["start"]), min(c["end"], len(text))) for c in cuts or ()):
                    if spans and cut[0] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], cut[1])
                    else:
                        spans.append(list(cut))
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array([len(t) for t in texts], pa.int64()), pa.array(kept, pa.binary()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=["doc", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   least: int = 100) -> DataFrame:
    """Cut every byte covered by a string of ``least`` bytes that also starts earlier in the corpus.

    Earlier means a smaller id, or further up in the same text.  Strings are
    judged on the texts as given, may overlap, and never cross documents.
    Returns the id, ``n_bytes``, ``kept`` (the remaining bytes; a cut may fall
    inside a character) and ``removed`` (the cut spans, in order, as byte
    offsets), one row per input row.

    A null text is empty; a text under ``least`` bytes is returned whole. Null
    ids come before all others.  Among different texts with one id, a hash of
    the text decides which is earlier; a row that repeats whole is the same
    document again and gets the same result.  Other columns are not read.
    Ids are whole numbers, and
    ``least`` is at least 32.
    """
    if least < 32:
        raise ValueError("least must be 32 or more")
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    rows = small_batches(docs).select(
        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("version"), text.alias("text"))
    keys = ["doc", "version"]

    places = rows.select("doc", "version", "text").mapInArrow(_places(least), _PLACES)
    anchor = Window.partitionBy("anchor")
    context = Window.partitionBy("anchor", "context").orderBy("doc", "version", "start")
    # Dealt by anchor alone, the places serve both windows with one shuffle.
    repeated = materialize(
        places.repartition("anchor").withColumn("nth", F.rank().over(context))
        .withColumn("contexts", F.sum((F.col("nth") == 1).cast("int")).over(anchor))
        .where("nth > 1 or contexts > 1 or end >= 0")
        .withColumn("wide", F.col("contexts") > WIDE).drop("contexts", "context"))

    wanted = repeated.where("nth = 1 and end < 0").groupBy(*keys).agg(
        F.collect_list(F.struct("anchor", "start", "wide")).alias("places"))
    suffixes = rows.select(*keys, "text").join(wanted, keys).mapInArrow(
        _suffixes(least), "anchor long, after binary, before binary, doc long, version int, start int, end int")
    found = suffixes.repartition("anchor").sortWithinPartitions("anchor", "after").mapInArrow(_cuts(least), _CUTS)
    certain = repeated.where("nth > 1 or end >= 0").select(
        *keys,
        F.when(F.col("end") >= 0, F.col("start")).otherwise(F.col("start") - (least - ANCHOR)).alias("start"),
        F.when(F.col("end") >= 0, F.col("end")).otherwise(F.col("start") + least).alias("end"))
    cuts = certain.unionByName(found).groupBy(*keys).agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    # Both joins read the same columns, so Spark shuffles the texts once.
    kept = rows.join(cuts, keys, "left").select("doc", "text", "cuts").mapInArrow(
        _kept, "doc long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>")
    return kept.select(F.nullif("doc", F.lit(NO_ID)).cast(docs.schema[id_column].dataType).alias(id_column), "n_bytes", "kept", "removed")
