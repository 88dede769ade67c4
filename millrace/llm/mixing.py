"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words by its weight, at most ``CEILING`` times
what it has.  A source at 2.4 times its size takes every document twice and
40 % of them once more.  Which ones is decided by the cube method: every
document starts with inclusion probability 0.4, and the probabilities of a few
documents at a time move along a direction that changes neither the expected
number of documents nor the expected number of words, until one of them
reaches 0 or 1.  Drawing each document by itself would miss both totals.

Sources are cut into blocks that tasks decide separately.  A block leaves two
documents open at most, and holds back a few more, each up to twice as long as
the one before.  These meet in the next round, until a source has only such a
handful left.  Of all ways to take some of them, the one closest to the target
is chosen: with lengths that double, some choice comes close to any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from millrace.llm.buffers import Texts, slices
from millrace.llm.groups import starts, whole_groups
from millrace.session import materialize

CEILING = 3.0
#: Documents that one task decides at a time.
BLOCK = 5_000
#: Documents that a block holds back for the last choice.
RUNGS = 16
_EDGE = 1e-9


@F.arrow_udf(LongType())
def _words(text: pa.Array) -> pa.Array:
    counts = [Texts.of(part.column("text")).n_words
              for part in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text")]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return _words(text.cast("string"))


def targets(sources: DataFrame, ceiling: float = CEILING) -> DataFrame:
    """Add each source's ``target``: all ``size`` shared by ``weight``, no more than ``ceiling`` times its own.

    What a source can't take goes to the others by their weights, until none
    is above its ceiling.
    """
    most, rate, known = F.col("size") * ceiling, 0.0, -1.0
    while rate > known:
        known = rate
        full = most <= F.col("weight") * known
        total, fixed, weight = sources.agg(
            F.sum("size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        rate = ((total or 0) - (fixed or 0)) / weight if weight else known
    return sources.withColumn("target", F.least(most, F.col("weight") * rate))


def fly(chance: np.ndarray, rows: np.ndarray, words: np.ndarray, seed: int) -> np.ndarray:
    """Inclusion chances moved to 0 or 1, all but two at most, with both totals kept.

    Three documents always allow a move: the cross product of their rows and
    words changes neither sum.
    """
    rng = np.random.default_rng(seed)
    order = np.argsort(-words, kind="stable").tolist()
    draws = rng.random(len(order)).tolist()
    p, m, w = chance.tolist(), rows.astype(float).tolist(), words.astype(float).tolist()
    held: list[int] = []
    for at in order:
        if _EDGE < p[at] < 1 - _EDGE:
            held.append(at)
        while len(held) == 3:
            a, b, c = held
            move = (m[b] * w[c] - m[c] * w[b], m[c] * w[a] - m[a] * w[c], m[a] * w[b] - m[b] * w[a])
            if not any(move):
                move = (m[b], -m[a], 0.0)
            up = min((1 - p[i] if u > 0 else p[i]) / abs(u) for i, u in zip(held, move) if u)
            down = min((p[i] if u > 0 else 1 - p[i]) / abs(u) for i, u in zip(held, move) if u)
            step = up if draws[at] * (up + down) < down else -down
            for i, u in zip(held, move):
                p[i] = min(1.0, max(0.0, p[i] + step * u))
            held = [i for i in held if _EDGE < p[i] < 1 - _EDGE]
    return np.where(np.array(p) <= _EDGE, 0.0, np.where(np.array(p) >= 1 - _EDGE, 1.0, p))


def ladder(words: np.ndarray) -> np.ndarray:
    """Up to ``RUNGS`` documents, from the shortest up, none longer than all before it together where there is a choice.

    Some of them come close to any number of words up to their sum.
    """
    order = np.argsort(words, kind="stable")
    lengths, open_, rungs, total = words[order], np.ones(len(words), bool), [], 0.0
    while len(rungs) < min(RUNGS, len(words)):
        at = int(np.searchsorted(lengths, total, "right")) - 1
        while at >= 0 and not open_[at]:
            at -= 1
        if at < 0:
            at = int(open_.argmax())
        open_[at] = False
        rungs.append(order[at])
        total += lengths[at]
    return np.array(rungs, int)


def land(chance: np.ndarray, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The few open chances set to 0 or 1 so that the words taken, and then the rows, come closest to those expected."""
    chance = chance.copy()
    left = np.flatnonzero((chance > 0) & (chance < 1))
    # The sums of all subsets: document i is in those whose number has bit i.
    off_words, off_rows = np.array([-chance[left] @ words[left]]), np.array([-chance[left] @ rows[left]])
    for at in left:
        off_words = np.concatenate([off_words, off_words + words[at]])
        off_rows = np.concatenate([off_rows, off_rows + rows[at]])
    best = int(np.argmin(np.abs(off_words) + np.abs(off_rows)))
    chance[left] = [best >> i & 1 for i in range(len(left))]
    return chance


def decide_giants(chance: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Chances with those of documents decided whose length the others couldn't make up for if they went the other way.

    The others' chances rise or fall in turn, so the expected words stay.
    """
    chance = chance.copy()
    for at in np.argsort(-words, kind="stable").tolist():
        open_ = (chance > _EDGE) & (chance < 1 - _EDGE)
        open_[at] = False
        spare, room = float(chance[open_] @ words[open_]), float((1 - chance[open_]) @ words[open_])
        more, less = words[at] * (1 - chance[at]), words[at] * chance[at]
        if more <= spare and less <= room:
            break
        if more - spare < less - room:
            chance[at] = 1.0
            chance[open_] *= 1 - min(1.0, more / spare if spare else 0.0)
        else:
            chance[at] = 0.0
            chance[open_] += (1 - chance[open_]) * min(1.0, less / room if room else 0.0)
    return chance


def settle(chance: np.ndarray, rows: np.ndarray, words: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """One block's chances moved to 0 or 1: all in the last round, all but a ladder and two others before."""
    chance = decide_giants(chance, words)
    flying = np.ones(len(chance), bool)
    flying[ladder(words)] = False
    chance[flying] = fly(chance[flying], rows[flying], words[flying], seed)
    return land(chance, rows, words) if last else chance


def _decide(last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            chance, rows, words, block = (
                table.column(c).to_numpy().copy() for c in ("chance", "rows", "words", "block"))
            edges = [*starts(table, ["block"]).tolist(), table.num_rows]
            for a, b in zip(edges, edges[1:]):
                chance[a:b] = settle(chance[a:b], rows[a:b], words[a:b], int(block[a]) & 0x7FFFFFFF, last)
            table = table.drop(["chance", "block"]).append_column("chance", pa.array(chance))
            yield from table.to_batches()
    return run


def sample(units: DataFrame) -> DataFrame:
    """Set every ``chance`` (0 to 1) to 0 or 1, keeping each source's expected rows and words.

    ``units`` has id, version, source, rows, words (of all its rows) and
    chance.  Tasks decide blocks of a source; open units meet in the next round.
    """
    done, open_units = None, units
    while True:
        sizes = open_units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).withColumnRenamed("source", "s")
        last = (sizes.agg(F.max("blocks")).first()[0] or 1) == 1
        dealt = open_units.join(sizes, open_units.source.eqNullSafe(F.col("s"))).select(
            *units.columns, F.xxhash64("source", F.pmod(F.xxhash64("id", "version"), F.col("blocks"))).alias("block"))
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in units.schema if f.name != "chance")
        decided = materialize(
            dealt.repartition("block").sortWithinPartitions("block", "id", "version")
            .mapInArrow(_decide(last), f"{kinds}, chance double"))
        settled = decided.where("chance in (0, 1)")
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done
        open_units = decided.where("chance not in (0, 1)")


def plan_mix(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", ceiling: float = CEILING) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has a ``source`` and its ``weight``; sources without one, or
    with a null or negative one, weigh 0.  Returns one row per distinct id,
    source and text: ``id``, ``source``, ``version`` (a hash of the text),
    ``rows`` (how often the row is delivered), ``size`` (words; a null text has none),
    ``source_size``, ``target`` and ``copies``.  Rows that repeat whole are
    taken together.  Null sources form one source.  Other columns are not read.
    """
    text = F.col(f"`{text_column}`").cast("string")
    units = materialize(
        docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").cast("string").alias("source"),
                    F.xxhash64(text).alias("version"), word_count(text).alias("size"))
        .groupBy("id", "source", "version", "size").agg(F.count("*").alias("rows")))
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("size"))
    weighed = weights.select(F.col("source").alias("w_source"), F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast(
        "double").alias("weight"))
    totals = materialize(totals.join(weighed, totals.source.eqNullSafe(F.col("w_source")), "left").select(
        "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    shares = targets(totals, ceiling).select(
        F.col("source").alias("s"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0).alias("times"))
    # Whole takes are certain; a remainder within rounding of a whole number is none.
    whole = F.floor(F.col("times") + _EDGE)
    planned = materialize(units.join(shares, units.source.eqNullSafe(F.col("s"))).drop("s").withColumns({
        "whole": whole, "chance": F.greatest(F.col("times") - whole, F.lit(0.0))}))
    keys = ["id", "source", "version"]
    drawn = sample(planned.where(F.col("chance") > _EDGE).select(
        *keys, "rows", (F.col("size") * F.col("rows")).alias("words"), "chance")).where("chance = 1").select(
        *(F.col(k).alias(f"d_{k}") for k in keys), F.lit(1).alias("extra"))
    same = [planned[k].eqNullSafe(F.col(f"d_{k}")) for k in keys]
    return planned.join(drawn, same, "left").select(
        *keys, "rows", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def mix(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", ceiling: float = CEILING) -> DataFrame:
    """The mixed corpus: each row, with all of its columns, as often as ``plan_mix`` takes it."""
    plan = plan_mix(docs, weights, id_column, text_column, source_column, ceiling).where("copies > 0").select(
        F.struct("id", "source", "version").alias("taken"), "copies")
    # The rows travel as one column, so none of theirs can clash with others.
    mine = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{source_column}`").cast("string").alias("source"),
        F.xxhash64(F.col(f"`{text_column}`").cast("string")).alias("version")).alias("own"))
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"taken.{c}")) for c in ("id", "source", "version")]
    return mine.join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
