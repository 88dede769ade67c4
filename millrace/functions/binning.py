"""Binning and code-table lookups as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.cleaning import col_of


def bin_edges(c: str | Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below the value: right-closed intervals, open tails.

    With edges 23, 30: 23 gives 0, 24 gives 1, 31 gives 2.  Null stays null.
    """
    c = col_of(c)
    count = sum((c > F.lit(e)).cast("int") for e in edges)
    return F.when(c.isNotNull(), count)


def bin_labelled(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the interval (lo, hi]; null outside the edges or for null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = col_of(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_ranges(c: str | Column, ranges: Sequence[tuple[float, float, float]]) -> Column:
    """Code of the closed range [lo, hi] holding the value; other values pass through."""
    c = col_of(c)
    expr = None
    for lo, hi, code in ranges:
        cond = c.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(c)


def code_map(mapping: Mapping) -> Column:
    """A literal map column from a Python dict (label -> code)."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def encode_categories(c: str | Column, codes: Mapping, on_unknown: str = "null") -> Column:
    """Fixed many-to-one label-to-code map, exact text.

    ``on_unknown='null'`` gives null for unlisted labels and null;
    ``on_unknown='error'`` fails the job naming the value.
    """
    c = col_of(c)
    looked_up = F.try_element_at(code_map(codes), c)
    if on_unknown == "error":
        message = F.concat(F.lit("unknown category: "), F.coalesce(c.cast("string"), F.lit("NULL")))
        return F.when(looked_up.isNull(), F.raise_error(message)).otherwise(looked_up)
    if on_unknown != "null":
        raise ValueError("on_unknown must be 'null' or 'error'")
    return looked_up


def relabel(c: str | Column, labels: Mapping) -> Column:
    """Replace listed values and pass the rest (and null) through as text."""
    c = col_of(c)
    return F.coalesce(F.try_element_at(code_map(labels), c.cast("string")), c.cast("string"))
