"""Merkle manifests: one root for a dataset, and for each row a proof that leads to it.

Rows become leaves, grouped into one tree per group; the groups' roots are the
leaves of a last tree.  A node is the hash of up to ``fanout`` neighbours.

Leaves are numbered in key order and cut into pages of ``fanout ** 3``.  A
page's task hashes its own subtree.  The levels above are built by a butterfly
exchange: in round r, pages whose numbers differ only in their r-th digit (to
the base ``fanout``) meet, swap the roots they hold and all hash the same
parent.  After the last round every page holds the tree's root and all that is
needed to climb to it from the page, so proofs need no pass back down.  Each
meeting has at most ``fanout`` parties, however large the tree is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from millrace.operators.numbering import range_numbered
from millrace.session import materialize

FANOUT = 16
#: Levels that a page's task hashes by itself.
PAGE_LEVELS = 3

Step = tuple[str, str]


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and the value; ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(leaves: list[str], size: int, fanout: int = FANOUT) -> list[list[str]]:
    """The leaves of a page and the levels above them, within a tree of ``size`` leaves."""
    out = [leaves]
    while size > 1 and len(out) <= PAGE_LEVELS:
        size = -(-size // fanout)
        out.append([digest("".join(out[-1][i:i + fanout])) for i in range(0, len(out[-1]), fanout)])
    return out


def climb(tree: list[list[str]], place: int, fanout: int = FANOUT) -> list[Step]:
    """What stands before and after a leaf's hash, and then after its parents', up to the page's root."""
    steps = []
    for nodes in tree[:-1]:
        first = place - place % fanout
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
        place //= fanout
    return steps


def fold(leaf: str, steps: list[Step]) -> str:
    """The root that a leaf leads to."""
    for before, after in steps:
        leaf = digest(before + leaf + after)
    return leaf


def _page_root(fanout: int):
    def run(page: pa.Table) -> pa.Table:
        page = page.sort_by("place")
        root = levels(page.column("leaf").to_pylist(), page.column("size")[0].as_py(), fanout)[-1][0]
        return page.slice(0, 1).select(["tree", "page", "size"]).append_column("hash", pa.array([root]))
    return run


def _prove(fanout: int):
    def run(page: pa.Table, above: pa.Table) -> pa.Table:
        page = page.sort_by("place")
        tree = levels(page.column("leaf").to_pylist(), page.column("size")[0].as_py(), fanout)
        upper = [(s["before"], s["after"]) for s in above.column("steps")[0].as_py()]
        rest = "".join(before + after for before, after in upper)
        proofs, folded = [], []
        for place, copy in enumerate(page.column("copy").to_pylist()):
            steps = climb(tree, place, fanout)
            proofs.append(digest("".join(before + after for before, after in steps) + rest))
            folded.append(fold(copy, steps + upper))
        same = lambda name: pa.array([above.column(name)[0].as_py()] * page.num_rows, pa.string())
        return pa.table([page.column("key"), page.column("leaf"), same("subroot"), same("root"), pa.array(proofs, pa.string()),
                         pa.array(folded, pa.string())], ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])
    return run


def exchange(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``nodes`` (tree, page, size, hash) with the tree's root as ``hash`` and the ``steps`` from each node to it.

    ``page`` numbers a tree's nodes from 0 without gaps; ``size`` counts them.
    """
    state = nodes.withColumn("steps", F.array().cast("array<struct<before:string,after:string>>"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    width = 1
    while width < largest:
        w = F.lit(width).cast("long")
        low, open_ = F.col("page") % w, F.col("size") > w
        # A short last subtree has too few pages to meet everyone, so each of them stands in for absent ones.
        present = F.least(w, F.col("size") - (F.col("page") - low))
        seats = F.when(open_, F.sequence(low, w - 1, present)).otherwise(F.array(low))
        met = (state.withColumn("low", F.explode(seats)).withColumn("guest", F.col("low") != F.col("page") % w)
               .groupBy("tree", "size", F.expr(f"page div {width * fanout}").alias("parent"), "low")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.expr(f"page div {width}").alias("subtree"), "hash", "page", "guest",
                   F.when(~F.col("guest"), F.col("steps")).alias("steps")))).alias("run")))
        joined = lambda keep: F.concat_ws("", F.transform(F.filter("run", keep), lambda m: m["hash"]))
        own = met.select("tree", "size", "run", F.explode(F.filter("run", lambda m: ~m["guest"])).alias("own"))
        step = F.struct(joined(lambda m: m["subtree"] < F.col("own.subtree")).alias("before"),
                        joined(lambda m: m["subtree"] > F.col("own.subtree")).alias("after"))
        state = materialize(own.select(
            "tree", F.col("own.page").alias("page"), "size",
            F.when(open_, F.sha2(joined(lambda m: F.lit(True)), 256)).otherwise(F.col("own.hash")).alias("hash"),
            F.when(open_, F.concat("own.steps", F.array(step))).otherwise(F.col("own.steps")).alias("steps")))
        width *= fanout
    return state


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, copy: Column | None = None, fanout: int = FANOUT) -> DataFrame:
    """Leaf, roots and proof of every row, and the root that a copy of the row leads to.

    Returns ``key``, ``leaf``, ``subroot`` (its group's), ``root``,
    ``proof_sha256`` (hash of all siblings from leaf to root), ``folded_root``
    and ``verified``.  ``leaf`` gives a row's hash as hex text (see
    ``row_hash``); ``copy`` gives that of the copy to check, which is the row
    itself by default.  A group's leaves ascend by key and then by hash, so
    repeated rows are leaves of their own and the root doesn't depend on the order
    of rows.  Null keys and groups come first; a null group is a group.  No
    rows give no rows.  Other columns are read only by ``leaf`` and ``copy``.
    """
    page = fanout ** PAGE_LEVELS
    hashed = rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), leaf.alias("leaf"),
                         (leaf if copy is None else copy).alias("copy"))
    placed = materialize(range_numbered(hashed, ["group", "key", "leaf"], "at"))
    groups = placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    groups = materialize(range_numbered(groups, ["group"], "tree"))
    found = groups.select(F.col("group").alias("g"), "tree", "first", "size")
    leaves = (placed.join(found, F.col("group").eqNullSafe(F.col("g")))
              .withColumn("place", F.col("at") - F.col("first")).withColumn("page", F.expr(f"place div {page}"))
              .select("tree", "page", "place", "size", "key", "leaf", "copy"))
    roots = leaves.groupBy("tree", "page").applyInArrow(_page_root(fanout), "tree long, page long, size long, hash string")
    pages = exchange(materialize(roots.withColumn("size", F.ceil(F.col("size") / page))), fanout)
    n_groups = groups.count()
    subroots = pages.where("page = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("page"), F.lit(n_groups).cast("long").alias("size"), "hash")
    top = exchange(subroots, fanout).select(F.col("page").alias("t"), F.col("hash").alias("root"), F.col("steps").alias("last"))
    above = pages.join(top, F.col("tree") == F.col("t")).select(
        "tree", "page", F.concat("steps", "last").alias("steps"), F.col("hash").alias("subroot"), "root")
    kind = hashed.schema["key"].dataType.simpleString()
    proved = leaves.groupBy("tree", "page").cogroup(above.groupBy("tree", "page")).applyInArrow(
        _prove(fanout), f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("key", key)
