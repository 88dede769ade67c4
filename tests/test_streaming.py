"""Keyed ordered streaming: the sliced window history and a rolling-statistics stream end to end."""

from __future__ import annotations

import datetime as dt
import math
import os
import pickle
import random
from collections import deque

import pytest
from millrace.streaming import ordered as O


class DictMapState:
    """A map state kept in a dict, for driving the history without a stream."""

    def __init__(self):
        self.data = {}

    def getValue(self, key):
        return self.data.get(key)

    def updateValue(self, key, value):
        self.data[key] = value

    def removeKey(self, key):
        self.data.pop(key, None)


def test_sliced_history_behaves_like_a_deque_across_batches():
    rng = random.Random(7)
    store, meta = DictMapState(), O.SlicedHistory.new_meta()
    expected = deque()
    t = 0
    for _batch in range(60):
        # Each batch sees the history afresh from the store, as a new micro-batch would.
        hist = O.SlicedHistory(store, meta, slice_items=3)
        for _ in range(rng.randint(0, 8)):
            if expected and rng.random() < 0.45:
                assert hist[0] == expected[0]
                assert hist.popleft() == expected.popleft()
            else:
                t += rng.randint(0, 2)
                entry = (t, rng.randint(-5, 5))
                hist.append(entry)
                expected.append(entry)
            assert bool(hist) == bool(expected) and len(hist) == len(expected)
        hist.flush()
        stored = [e for s in meta["slices"] for e in pickle.loads(store.data[(s,)][0])]
        assert stored == list(expected)
        # Emptied slices leave the store; live slices hold at most three entries.
        assert set(store.data) == {(s,) for s in meta["slices"]}
        assert all(len(pickle.loads(v[0])) <= 3 for v in store.data.values())


def _ts(minutes: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)


def _brute_rolling(rows, window_us):
    """Trailing [t - w, t] count, mean and population std over distinct readings of a key."""
    out = {}
    for r in rows:
        same = [x for x in rows if x[1:3] == r[1:3] and x[4] is not None
                and r[3] - dt.timedelta(microseconds=window_us) <= x[3] <= r[3]]
        vals = [x[4] for x in same]
        n = len(vals)
        mean = sum(vals) / n
        std = math.sqrt(max(sum(v * v for v in vals) / n - mean * mean, 0.0))
        out[r[0]] = (n, mean, std)
    return out


def test_tiny_and_huge_values_keep_their_statistics():
    values = [4e-7, 2e-7, 1e15, 1e15 + 2, 3e-300]
    stats = O.RollingStats(10, 0, 1)
    memo = stats.start(("d", "s")) | {"hist": deque()}
    rows = [{"ts_us": 6 * i, "reading_id": i, "value": v} for i, v in enumerate(values)]
    got = [(r[6], r[7]) for r in stats.step(("d", "s"), memo, rows)]
    assert got == [(4e-7, 0.0), (3e-7, pytest.approx(1e-7)), (pytest.approx(5e14), pytest.approx(5e14)), (1e15 + 1, 1.0),
                   (pytest.approx(5e14), pytest.approx(5e14))]
