"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  Groups above an eighth of a shard are
few and get their shards first, the largest ones before the others; each stays
whole if any shard has room for it.  Every other document starts in a shard
that a hash of its id names.  In each round a group's documents are drawn to
the shard that holds most of them, as far as that shard's quota allows; quotas
are handed out by ranges of a hash over the groups, so a group moves whole.
Single documents then fill the shards up, and numbers of documents differ by
one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.numbering import ROWS_PER_TASK, numbered
from millrace.session import materialize

#: Steps in which a shard's quota is handed out.
STEPS = 256


def _at(values, index: Column) -> Column:
    """The value of a short list at a column's position."""
    return F.get(F.array(*(F.lit(int(v)) for v in values)), index.cast("int"))


def _shard_of(place: Column, upto) -> Column:
    """The shard of a place, counted over all shards, that each end before ``upto``."""
    return F.size(F.filter(F.array(*(F.lit(int(u)) for u in upto)), lambda u: u <= place))


def place_large(groups: list[tuple[int, int]], sizes: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Shards for groups given as (link, members): rows ``first`` to ``upto`` - 1 of a link go to ``shard``.

    The largest group comes first.  Each goes to the fullest shard that can
    still hold it; if none can, it fills the emptiest one and its rest goes on.
    """
    room, parts = sizes.copy(), []
    for link, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        first = 0
        while first < members:
            fits = np.flatnonzero(room >= members - first)
            shard = int(fits[room[fits].argmin()] if len(fits) else room.argmax())
            upto = min(members, first + int(room[shard]))
            parts.append((link, first, upto, shard))
            room[shard] -= upto - first
            first = upto
    return parts


def propagate(linked: DataFrame, shards: int, quota: np.ndarray, rounds: int = 8) -> DataFrame:
    """Move linked rows towards the shard where most of their group is.

    ``linked`` has a ``link`` (long) that the rows of a group share and the
    current ``shard``.  No shard takes rows beyond its ``quota``.  Stops when no
    group can move.
    """
    step = F.pmod("link", F.lit(STEPS))
    for _ in range(rounds):
        tally = materialize(linked.groupBy("link", "shard").agg(F.count("*").alias("n")))
        held = np.zeros(shards, np.int64)
        for r in tally.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            held[r["shard"]] = r["n"]
        room = np.maximum(quota - held, 0)
        rank = F.struct((_at(room, F.col("shard")) > 0).alias("open"), "n", (-F.col("shard")).alias("low"))
        best = tally.groupBy("link").agg(F.max_by("shard", rank).alias("best"), F.count("*").alias("spread")).where("spread > 1")
        wanted = np.zeros((shards, STEPS), np.int64)
        movers = tally.join(best, "link").where("shard != best").groupBy("best", step.alias("step")).agg(F.sum("n").alias("n"))
        for r in movers.collect():
            wanted[r["best"], r["step"]] = r["n"]
        accepted = np.zeros((shards, STEPS), bool)
        for shard, own in enumerate(wanted.tolist()):
            for k in (k for k in range(STEPS) if 0 < own[k] <= room[shard]):
                if own[k] <= room[shard]:
                    accepted[shard, k] = True
                    room[shard] -= own[k]
        if not accepted.any():
            break
        marks = F.array(*(F.lit("".join(map(str, row))) for row in accepted.astype(int).tolist()))
        moves = best.where(F.get(marks, F.col("best")).substr((step + 1).cast("int"), F.lit(1)) == "1").select("link", "best")
        linked = materialize(linked.join(moves, "link", "left").withColumn("shard", F.coalesce("best", "shard")).drop("best"))
    return linked


def assign_shards(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text",
                  rounds: int = 8) -> DataFrame:
    """Put each document into one of ``shards`` shards whose document counts differ by one at most.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus 16 for the row), ``text_crc32``, ``shard`` (from 0) and ``slot``, its
    place there, gapless from 0.  A null text counts as an empty one.  Rows
    with equal ids are separate documents; other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(f"`{id_column}`").alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("link")))
    total = rows.count()
    size = total // shards + (np.arange(shards) < total % shards)
    groups = materialize(rows.groupBy("link").agg(F.count("*").alias("members")).where("members > 1"))
    large = groups.where(F.col("members") > max(1, total // shards // 8)).collect()
    parts = place_large([(r["link"], r["members"]) for r in large], size)
    free = size.copy()
    for _, first, upto, shard in parts:
        free[shard] -= upto - first

    # Groups that no shard can hold are numbered, to be cut where a shard is full.
    cut = {link for link, first, _, _ in parts if first}
    table = lambda chosen: F.broadcast(docs.sparkSession.createDataFrame(chosen, "link long, first long, upto long, shard int"))
    columns = ["id", "size", "text_crc32", "link", "shard", "tier"]
    placed = rows.join(table([p for p in parts if p[0] not in cut]), "link").withColumn("tier", F.lit(0)).select(columns)
    if cut:
        pieces = table([p for p in parts if p[0] in cut])
        members = materialize(rows.join(pieces, "link", "left_semi"))
        members = numbered(members, ["link"], ["id"], "nth", max(1, min(total // shards, ROWS_PER_TASK)))
        placed = placed.unionByName(members.join(pieces, "link").where("nth >= first and nth < upto")
                                    .withColumn("tier", F.lit(0)).select(columns))

    # The others start where places are free, as many in each shard as it has.
    start = F.pmod(F.xxhash64("id", "link"), F.lit(max(1, int(free.sum()))))
    others = materialize(rows.join(table(parts), "link", "left_anti").join(groups, "link", "left").select(
        "id", "size", "text_crc32", "link", _shard_of(start, free.cumsum()).alias("shard"),
        F.when(F.col("members").isNotNull(), 1).otherwise(2).alias("tier")))
    moved = (placed.unionByName(propagate(others.where("tier = 1"), shards, free, rounds).select(columns))
             .unionByName(others.where("tier = 2")))

    # Large groups take the first places of their shard, then other linked documents; single ones follow up to its size.
    moved = materialize(numbered(materialize(moved), ["shard", "tier"], ["link", "id"], "nth"))
    held = np.zeros((shards, 3), np.int64)
    for r in moved.groupBy("shard", "tier").agg(F.count("*").alias("n")).collect():
        held[r["shard"], r["tier"]] = r["n"]
    before = (F.when(F.col("tier") == 0, 0).when(F.col("tier") == 1, _at(held[:, 0], F.col("shard")))
              .otherwise(_at(held[:, :2].sum(1), F.col("shard"))))
    moved = moved.withColumn("slot", (F.col("nth") + before).cast("long"))
    inside = F.col("slot") < _at(size, F.col("shard"))
    columns = [F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot"]
    staying = moved.where(inside).select(*columns)

    # What exceeds a shard fills the free places of the others, in order.
    stay = np.minimum(held.sum(1), size)
    upto = np.cumsum(size - stay)
    over = materialize(moved.where(~inside).select("id", "size", "text_crc32", "link", F.lit(0).alias("all")))
    over = numbered(over, ["all"], ["link", "id"], "nth")
    over = over.withColumn("shard", _shard_of(F.col("nth"), upto)).withColumn(
        "slot", F.col("nth") - _at(upto - (size - stay), F.col("shard")) + _at(stay, F.col("shard")))
    return staying.unionByName(over.select(*columns))
