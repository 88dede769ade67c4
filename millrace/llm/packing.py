"""Tokenised documents packed into training sequences of bounded size.

``token_pieces`` turns texts into token ids and cuts only what exceeds a whole
sequence.  ``pack`` then places pieces by vector best fit: a sequence has room
for tokens, for documents and for attention cost (the sum of squared lengths),
a piece needs some of each, and it goes where all three fit and the remaining
room suits it best.

Pieces of one length are alike, so the search runs over lengths with their
counts, of which there are at most as many as a sequence has tokens, however
large the corpus.  Spark then numbers the pieces of each length and looks up
each one's place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millrace.llm.buffers import SpanHashes, Texts, slices, small_batches
from millrace.llm.numbering import numbered
from millrace.session import materialize

#: Words whose ids a task keeps; a full memory is emptied and filled anew.
REMEMBERED = 600_000
#: Words encoded in one call; what the tokenizer returns takes many times a word's own size.
ENCODED = 10_000
#: Bytes of text whose words are looked up at once.
SLICE_BYTES = 1 << 19
_memories: dict[str, _Memory] = {}


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALPHANUMERIC = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))


def _words(column: pa.Array) -> Texts:
    """The words of some texts, cut and folded so that fewer are distinct without changing a token.

    A full stop or comma after a plain letter or digit is a word of its own.
    ASCII letters are folded, as the tokenizer folds them too; names of control
    tokens are the one thing that it reads as written.
    """
    t = Texts.of(column)
    if b"<|" not in t.data.tobytes():
        t.data = _LOWER[t.data]
    last = t.data[t.ends - 1]
    marked = (t.ends - t.starts > 1) & ((last == 46) | (last == 44))
    marked[marked] = _ALPHANUMERIC[t.data[t.ends[marked] - 2]]
    place = np.flatnonzero(marked)
    ends = t.ends - marked
    t.starts = np.insert(t.starts, place + 1, t.ends[place] - 1)
    t.ends = np.insert(ends, place + 1, t.ends[place])
    t.first = t.first + np.concatenate([[0], np.cumsum(marked)])[t.first]
    return t


class _Memory:
    """A task's tokenizer and the ids of words that it has encoded, in flat arrays sorted by the words' hashes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.sizes, self.ids = (np.zeros(0, t) for t in ("u8", "i8", "i4", "<u4"))

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that have no ids yet."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] != hashes)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given in the order of their hashes."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum()))])


def _word_ids(t: Texts, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in order, and how many each word has.

    No token spans ASCII white space, so each distinct word is encoded once
    and its ids are copied to every place where it stands.
    """
    if path not in _memories:
        _memories[path] = _Memory(path)
    memory = _memories[path]
    hashes, first, which = np.unique(SpanHashes(t.data).of(t.starts, t.ends), return_index=True, return_inverse=True)
    if len(memory.hashes) > REMEMBERED:
        memory.clear()
    new, data = memory.unknown(hashes), t.data.tobytes()
    for at in range(0, len(new), ENCODED):
        some = new[at:at + ENCODED]
        spans = zip(t.starts[first[some]].tolist(), t.ends[first[some]].tolist())
        memory.learn(hashes[some], [data[a:b].decode("utf-8", "replace") for a, b in spans])
    row = np.searchsorted(memory.hashes, hashes)[which]
    lengths = memory.sizes[row].astype(np.int64)
    shift = memory.starts[row] - (np.cumsum(lengths) - lengths)
    return memory.ids[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))], lengths


def _pieces(path: str, limit: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                t = _words(part.column("text"))
                ids, lengths = _word_ids(t, path)
                upto = np.concatenate([[0], np.cumsum(lengths)])[t.first]
                ids = np.insert(ids, upto[1:], end).astype("<u4")
                upto = upto + np.arange(len(upto))
                n = np.diff(upto)
                pieces = -(-n // limit)
                doc = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * limit
                length = np.minimum(limit, n[doc] - start)
                edges = np.append(upto[doc] + start, len(ids)) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), packed], ["id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of whole texts, each closed by the id ``end`` and cut into pieces of ``limit`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file whose tokens never span
    white space; executors read it.  Returns the id, ``piece`` (from 0),
    ``start`` (ids of the document before the piece), ``length`` and ``ids``
    (little-endian unsigned 32-bit).  A null or empty text is one piece with
    the closing id.  Other columns are not read.
    """
    rows = small_batches(docs).select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_pieces(tokenizer, limit, end), f"id {kind}, piece int, start long, length long, ids binary"
                           ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each kind of room counts in the choice of a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


@dataclass
class Places:
    """Places for the pieces of one length: ``each`` in every one of ``sequences`` sequences in a row."""

    length: int
    sequences: int
    each: int
    sequence: int = 0
    offset: int = 0


def best_fit(counts: dict[int, int], capacity: Capacity = Capacity(), rule: str = "norm") -> list[Places]:
    """Place ``counts[length]`` pieces of every length, longest first.

    Sequences with the same content are one class.  A piece goes to the class
    that has room for it in every respect and, by rule ``norm``, keeps the
    smallest weighted norm of room, or, by rule ``dot``, has the largest
    weighted dot product of its room with the piece's needs.
    """
    room, weights = capacity.room, np.array(capacity.weights)
    left = np.zeros((64, 3), np.int64)
    number = np.zeros(64, np.int64)
    content: list[tuple] = []

    def add(n: int, rest: np.ndarray, items: tuple) -> None:
        nonlocal left, number
        if n:
            if len(content) == len(left):
                left, number = np.concatenate([left, left * 0]), np.concatenate([number, number * 0])
            left[len(content)], number[len(content)] = rest, n
            content.append(items)

    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        todo = counts[length]
        while todo:
            n = len(content)
            fits = np.flatnonzero((number[:n] > 0) & (left[:n] >= need).all(1))
            if not len(fits):
                each = int((room // need).min())
                add(todo // each, room - each * need, ((length, each),))
                if todo % each:
                    add(1, room - todo % each * need, ((length, todo % each),))
                break
            if rule == "dot":
                best = fits[np.argmax((left[fits] / room * (need / room)) @ weights)]
            else:
                best = fits[np.argmin(((left[fits] - need) / room) ** 2 @ weights)]
            each = min(int((left[best] // need).min()), todo)
            taken = min(int(number[best]), todo // each)
            number[best] -= taken
            add(taken, left[best] - each * need, (*content[best], (length, each)))
            todo -= taken * each
    places, sequence = [], 0
    for n, items in zip(number.tolist(), content):
        offset = 0
        for length, each in items if n else ():
            places.append(Places(length, n, each, sequence, offset))
            offset += length * each
        sequence += n
    return places


def _locate(places: list[Places]):
    """A column function from a piece's length and number among its equals to its sequence and offset."""
    places = sorted(places, key=lambda p: p.length)
    length, n, each, sequence, offset = np.array(
        [(p.length, p.sequences, p.each, p.sequence, p.offset) for p in places], np.int64).reshape(-1, 5).T
    upto = np.cumsum(n * each)
    first = upto - n * each
    lengths, at = np.unique(length, return_index=True)
    base = first[at]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def locate(own: pa.Array, nth: pa.Array) -> pa.Array:
        own, nth = own.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False)
        total = base[np.searchsorted(lengths, own)] + nth
        row = np.searchsorted(upto, total, "right")
        within = total - first[row]
        return pa.StructArray.from_arrays(
            [pa.array(sequence[row] + within // each[row]), pa.array(offset[row] + within % each[row] * own)],
            ["sequence_id", "offset"])
    return locate


def pack(pieces: DataFrame, order: list[str], capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` there; sequences fill without gaps from 0.

    ``pieces`` has a ``length`` of at least 1, and the ``order`` columns tell
    its rows apart, which makes reruns agree; rows equal in all of them take
    any of their places.  All columns stay; earlier columns named
    ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = _locate(best_fit(counts, capacity, rule))(F.col("length"), F.col("_nth"))
    return (numbered(pieces, ["length"], order, "_nth").withColumn("_place", place)
            .select(*(f"`{c}`" for c in pieces.columns), "_place.sequence_id", "_place.offset"))
