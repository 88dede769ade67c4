"""Whole groups of rows inside tasks, from partitions that Spark has shuffled and sorted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may be smaller) that never split a group.

    The partition must be sorted by ``keys``.  Only the rows since the last
    table are held, so memory is bounded by ``rows`` and the largest group.
    """
    held: list[pa.RecordBatch] = []
    n, wanted = 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < wanted:
            continue
        table = pa.Table.from_batches(held)
        cut = int(starts(table, keys)[-1])
        if cut:
            yield table.slice(0, cut).combine_chunks()
            held = table.slice(cut).combine_chunks().to_batches()
            n, wanted = table.num_rows - cut, rows
        else:
            wanted = 2 * n
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of each group of a table sorted by ``keys``."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
