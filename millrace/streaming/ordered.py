"""Keyed, event-time ordered processing of live readings with ``transformWithStateInPandas``.

One task walks all readings of a key, a row at a time.  That suits many small
keys; ``millrace.streaming.settled`` also serves devices that report very often.

Rows reach a key unsorted and spread over micro-batches.  Each key buffers
its rows until the watermark passes them, then hands them to a processor in
``(ts, reading_id)`` order, exactly once:

* a row is ready when ``ts < watermark``; no later row can have an earlier
  ``ts`` once rows arriving more than the watermark delay after their event
  time have been set aside (the jobs do that first);
* copies of a reading are dropped while buffered, and rows behind the
  emitted frontier (already processed) are ignored;
* an event-time timer at the earliest buffered time wakes the key when the
  watermark moves on without new rows for it.

Per key, the state store (RocksDB) holds three parts, none of which grows
with a key's whole history or is rewritten whole when one key is hot:

* ``pending``: the buffered rows, bounded by the watermark delay;
* ``progress``: one small value with the emitted frontier and the
  processor's memo (latest values, running sums, fitted model);
* ``history``: the trailing window's items in numbered slices of a few
  hundred entries each (a map from slice number to items); a batch appends
  to the newest slice and trims or drops the oldest ones only.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

# Every double is a whole multiple of this fraction, so sums of multiples are exact at any size.
UNIT = 1 << 1074
# transformWithState keeps its state in RocksDB.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Entries per stored slice of a trailing window's history.
SLICE_ITEMS = 256

PENDING_FIELDS = ("ts_us", "reading_id", "series", "value", "is_abnormal")
PENDING_SCHEMA = "ts_us bigint, reading_id bigint, series string, value double, is_abnormal boolean"
PROGRESS_SCHEMA = "memo binary"
SLICE_KEY_SCHEMA = "slice bigint"
SLICE_VALUE_SCHEMA = "items binary"


def multiple(x: float) -> int:
    """A finite value as a whole number of ``1 / UNIT``."""
    over, under = x.as_integer_ratio()
    return over * (UNIT // under)


class Processor:
    """Turns ready rows of one key, in order, into output rows.

    A memo with a ``hist`` entry gets a trailing-window history that behaves
    like a deque of ``(t, item)`` in time order (``append``, ``[0]``,
    ``popleft``, truth value).
    """

    columns: Sequence[str] = ()
    output_schema: str = ""

    def start(self, key: tuple) -> dict:
        return {}

    def step(self, key: tuple, memo: dict, rows: list[dict]) -> list[tuple]:
        raise NotImplementedError


class SlicedHistory:
    """A deque-like trailing-window history stored in map state as numbered slices.

    Entries arrive in time order and are packed into consecutive slices of
    at most ``slice_items`` entries, so a sparse key keeps its window in one
    slice and a hot key's batch touches only the newest and oldest slices.
    ``meta`` (kept in the progress value) lists the live slice numbers in
    order and counts the entries.  Slices touched in a batch are cached and
    written back (or removed when emptied) by ``flush``.
    """

    def __init__(self, state, meta: dict, slice_items: int = SLICE_ITEMS):
        self.state, self.meta, self.slice_items = state, meta, slice_items
        self.cache: dict[int, deque] = {}
        self.dirty: set[int] = set()

    @staticmethod
    def new_meta() -> dict:
        return {"slices": deque(), "count": 0, "next": 0}

    def _load(self, s: int) -> deque:
        if s not in self.cache:
            stored = self.state.getValue((s,))
            self.cache[s] = deque(pickle.loads(stored[0])) if stored is not None else deque()
        return self.cache[s]

    def __bool__(self) -> bool:
        return self.meta["count"] > 0

    def __len__(self) -> int:
        return self.meta["count"]

    def append(self, entry: tuple) -> None:
        slices = self.meta["slices"]
        if not slices or len(self._load(slices[-1])) >= self.slice_items:
            s = self.meta["next"]
            self.meta["next"] += 1
            slices.append(s)
            # A new slice number has nothing stored yet.
            self.cache[s] = deque()
        s = slices[-1]
        self.cache[s].append(entry)
        self.dirty.add(s)
        self.meta["count"] += 1

    def __getitem__(self, i: int) -> tuple:
        if i != 0 or not self:
            raise IndexError(i)
        return self._load(self.meta["slices"][0])[0]

    def popleft(self) -> tuple:
        slices = self.meta["slices"]
        s = slices[0]
        items = self._load(s)
        entry = items.popleft()
        self.dirty.add(s)
        self.meta["count"] -= 1
        if not items:
            slices.popleft()
        return entry

    def flush(self) -> None:
        for s in self.dirty:
            items = self.cache[s]
            if items:
                self.state.updateValue((s,), (pickle.dumps(list(items)),))
            else:
                self.state.removeKey((s,))
        self.dirty.clear()


def _to_us(series: pd.Series) -> pd.Series:
    return series.astype("datetime64[us]").astype("int64")


def _plain(v):
    """A pandas cell as a plain Python value (missing as None)."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


class OrderedProcessor(StatefulProcessor):
    """The stateful processor that buffers, orders and feeds a ``Processor`` per key."""

    def __init__(self, processor: Processor):
        self.processor = processor

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", PENDING_SCHEMA)
        self.progress = handle.getValueState("progress", PROGRESS_SCHEMA)
        self.history = handle.getMapState("history", SLICE_KEY_SCHEMA, SLICE_VALUE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._advance(key, rows, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key, iter(()), timerValues, fired=True)

    def close(self) -> None:
        pass

    def _advance(self, key, frames, timerValues, fired: bool = False) -> Iterator[pd.DataFrame]:
        key = tuple(key)
        if self.progress.exists():
            frontier, memo, meta = pickle.loads(self.progress.get()[0])
        else:
            frontier, memo, meta = None, self.processor.start(key), SlicedHistory.new_meta()
        pending: dict[int, dict] = {}
        if self.pending.exists():
            for row in self.pending.get():
                rec = dict(zip(PENDING_FIELDS, row))
                pending[rec["reading_id"]] = rec
        # A fired timer is gone; the next one is registered afresh below.
        changed = fired
        if fired:
            meta["timer"] = None
        for pdf in frames:
            if pdf.empty:
                continue
            pdf = pdf.assign(ts_us=_to_us(pdf["ts"]))
            for rec in pdf[list(PENDING_FIELDS)].to_dict("records"):
                rec = {k: _plain(v) for k, v in rec.items()}
                if frontier is not None and (rec["ts_us"], rec["reading_id"]) <= frontier:
                    continue
                if rec["reading_id"] not in pending:
                    pending[rec["reading_id"]] = rec
                    changed = True
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        ready = sorted((r for r in pending.values() if r["ts_us"] < watermark_us),
                       key=lambda r: (r["ts_us"], r["reading_id"]))
        out: list[tuple] = []
        history = None
        if ready:
            if "hist" in memo:
                history = SlicedHistory(self.history, meta)
                memo["hist"] = history
            out = self.processor.step(key, memo, ready)
            for r in ready:
                del pending[r["reading_id"]]
            frontier = (ready[-1]["ts_us"], ready[-1]["reading_id"])
            changed = True
            if history is not None:
                history.flush()
                memo["hist"] = None
        if changed:
            if pending:
                self.pending.put([tuple(r[f] for f in PENDING_FIELDS) for r in pending.values()])
            else:
                self.pending.clear()
            wake = min(r["ts_us"] for r in pending.values()) // 1000 + 1 if pending else None
            if meta.get("timer") != wake:
                if meta.get("timer") is not None:
                    self.handle.deleteTimer(meta["timer"])
                if wake is not None:
                    self.handle.registerTimer(wake)
                meta["timer"] = wake
            self.progress.update((pickle.dumps((frontier, memo, meta)),))
        if out:
            frame = pd.DataFrame(out, columns=list(self.processor.columns))
            if "ts" in frame.columns:
                frame["ts"] = pd.to_datetime(frame["ts"], unit="us")
            yield frame


def ordered_stream(stream: DataFrame, keys: Sequence[str], processor: Processor) -> DataFrame:
    """Run ``processor`` per key over a stream already watermarked on ``ts`` (append mode).

    Set the watermark before any filter, so that rows filtered out still
    move event time forward for the keys that remain.  The session's state
    store is switched to RocksDB, which transformWithState requires, with
    changelog checkpointing so that a commit writes only the changes.
    """
    conf = stream.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    # Commits write the batch's changes, not a snapshot of every key's state.
    conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return (stream.groupBy(*keys)
            .transformWithStateInPandas(OrderedProcessor(processor), processor.output_schema,
                                        "Append", "EventTime"))


# ---------------------------------------------------------------- processors

class RollingStats(Processor):
    """Trailing-window n, mean and population std per (device, series); equal times see each other."""

    columns = ("reading_id", "device", "series", "ts", "value", "n", "mean", "std", "is_abnormal")
    output_schema = ("reading_id bigint, device string, series string, ts timestamp, value double, "
                     "n bigint, mean double, std double, is_abnormal boolean")

    def __init__(self, window_us: int, minimum: float, maximum: float):
        self.window_us, self.minimum, self.maximum = window_us, minimum, maximum

    def start(self, key):
        return {"hist": None, "n": 0, "s1": 0, "s2": 0}

    def step(self, key, m, rows):
        device, series = key
        out = []
        i = 0
        while i < len(rows):
            t = rows[i]["ts_us"]
            j = i
            while j < len(rows) and rows[j]["ts_us"] == t:
                x = multiple(rows[j]["value"])
                m["hist"].append((t, rows[j]["value"]))
                m["n"] += 1
                m["s1"] += x
                m["s2"] += x * x
                j += 1
            while m["hist"] and m["hist"][0][0] < t - self.window_us:
                x = multiple(m["hist"].popleft()[1])
                m["n"] -= 1
                m["s1"] -= x
                m["s2"] -= x * x
            n = m["n"]
            # Division of whole numbers rounds only once.
            mean = m["s1"] / (n * UNIT)
            std = math.sqrt((n * m["s2"] - m["s1"] * m["s1"]) / (n * n * UNIT * UNIT))
            for r in rows[i:j]:
                v = r["value"]
                out.append((r["reading_id"], device, series, t, v, n, mean, std,
                            bool(v < self.minimum or v > self.maximum)))
            i = j
        return out


class AsOf(Processor):
    """Latest value (and flag) of each chosen series per device; emits vectors once all reported."""

    def __init__(self, series: Sequence[str]):
        self.series = list(series)
        self.columns = ("reading_id", "device", "ts", *self.series, "flagged")
        self.output_schema = ("reading_id bigint, device string, ts timestamp, "
                              + ", ".join(f"{s} double" for s in self.series) + ", flagged boolean")

    def start(self, key):
        return {"latest": {}}

    def vectors(self, m, rows):
        for r in rows:
            if r["series"] not in self.series:
                continue
            m["latest"][r["series"]] = (r["value"], bool(r["is_abnormal"]) if r["is_abnormal"] is not None
                                        and not pd.isna(r["is_abnormal"]) else False)
            if len(m["latest"]) == len(self.series):
                vals = [m["latest"][s][0] for s in self.series]
                flagged = any(m["latest"][s][1] for s in self.series)
                yield r, vals, flagged

    def step(self, key, m, rows):
        (device,) = key
        return [(r["reading_id"], device, r["ts_us"], *vals, flagged) for r, vals, flagged in self.vectors(m, rows)]


class Latest(Processor):
    """Each reading with the latest value of every series of its device so far, whichever series those are."""

    columns = ("reading_id", "device", "series", "ts", "known", "latest")
    output_schema = ("reading_id bigint, device string, series string, ts timestamp, "
                     "known array<string>, latest array<double>")

    def start(self, key):
        return {"latest": {}}

    def step(self, key, m, rows):
        out = []
        for r in rows:
            m["latest"][r["series"]] = r["value"]
            out.append((r["reading_id"], *key, r["series"], r["ts_us"], list(m["latest"]), list(m["latest"].values())))
        return out


class GaussianAdaptive(AsOf):
    """Score each vector with the previous sigma, then refit on the trailing window of unflagged vectors."""

    columns = ("reading_id", "device", "ts", "deviation", "sigma_used", "z", "likelihood", "is_abnormal")
    output_schema = ("reading_id bigint, device string, ts timestamp, deviation double, sigma_used double, "
                     "z double, likelihood double, is_abnormal boolean")

    def __init__(self, feature: str, reference: str, window_us: int, critical: float):
        super().__init__([feature, reference])
        self.columns = GaussianAdaptive.columns
        self.output_schema = GaussianAdaptive.output_schema
        self.window_us, self.critical = window_us, critical

    def start(self, key):
        return {"latest": {}, "hist": None, "n": 0, "s2": 0, "sigma": 0.0}

    def step(self, key, m, rows):
        (device,) = key
        out = []
        for r, (f, ref), flagged in self.vectors(m, rows):
            dev = f - ref
            z = dev / max(1e-99, m["sigma"])
            out.append((r["reading_id"], device, r["ts_us"], dev, m["sigma"], z, 100.0 * math.exp(-(z * z) / 2.0),
                        True if abs(z) > self.critical else None))
            if not flagged:
                t = r["ts_us"]
                m["hist"].append((t, dev))
                m["n"] += 1
                m["s2"] += multiple(dev) ** 2
                while m["hist"] and m["hist"][0][0] < t - self.window_us:
                    _, old = m["hist"].popleft()
                    m["n"] -= 1
                    m["s2"] -= multiple(old) ** 2
                m["sigma"] = math.sqrt(m["s2"] / (m["n"] * UNIT * UNIT))
        return out


class RidgeAdaptive(AsOf):
    """Predict with the previous model, then refit ridge (standardised features) on the trailing window."""

    columns = ("reading_id", "device", "ts", "power", "prediction")

    def __init__(self, features: Sequence[str], target: str, alpha: float, window_us: int):
        super().__init__([*features, target])
        self.target, self.width = target, len(features)
        self.columns = ("reading_id", "device", "ts", target, "prediction")
        self.output_schema = f"reading_id bigint, device string, ts timestamp, {target} double, prediction double"
        self.alpha, self.window_us = alpha, window_us

    def start(self, key):
        return {"latest": {}, "hist": None, "sums": [0] * len(self._terms([0.0] * (self.width + 1))), "model": None}

    @staticmethod
    def _terms(values: Sequence[float]) -> tuple:
        """What a vector, its target last, adds to the window's sums: count, values, squares and products."""
        *x, y = map(multiple, values)
        return (1, *x, y, *(a * a for a in x), *(a * b for a, b in combinations(x, 2)), *(a * y for a in x))

    def _fit(self, s):
        k, n = self.width, s[0]
        x, y = s[1:k + 1], s[k + 1]
        squares, products, pull = s[k + 2:2 * k + 2], s[2 * k + 2:-k], s[-k:]

        def centred(sa, sb, sab):
            return (n * sab - sa * sb) / (n * UNIT * UNIT)

        spread = np.diag([centred(a, a, aa) for a, aa in zip(x, squares)])
        for (i, j), ab in zip(combinations(range(k), 2), products):
            spread[i, j] = spread[j, i] = centred(x[i], x[j], ab)
        std = np.array([math.sqrt(v / n) or 1.0 for v in np.diag(spread)])
        beta = np.linalg.solve(spread / np.outer(std, std) + float(self.alpha) * np.eye(k),
                               np.array([centred(a, y, ay) for a, ay in zip(x, pull)]) / std)
        return (y / (n * UNIT), *beta.tolist(), *(c for a, d in zip(x, std.tolist()) for c in (a / (n * UNIT), d)))

    def step(self, key, m, rows):
        (device,) = key
        out = []
        for r, vector, flagged in self.vectors(m, rows):
            mdl = m["model"]
            pred = None
            if mdl is not None:
                beta, means, stds = mdl[1:self.width + 1], mdl[self.width + 1::2], mdl[self.width + 2::2]
                pred = mdl[0] + sum(b * (x - mean) / std for b, x, mean, std in zip(beta, vector, means, stds))
            out.append((r["reading_id"], device, r["ts_us"], vector[-1], pred))
            if not flagged:
                t = r["ts_us"]
                m["hist"].append((t, tuple(vector)))
                m["sums"] = [s + x for s, x in zip(m["sums"], self._terms(vector))]
                while m["hist"] and m["hist"][0][0] < t - self.window_us:
                    _, old = m["hist"].popleft()
                    m["sums"] = [s - x for s, x in zip(m["sums"], self._terms(old))]
                m["model"] = self._fit(m["sums"])
        return out


class Cursor(Processor):
    """Publishes each reading of a (device, series) once, in order, advancing the series cursor."""

    columns = ("reading_id", "device", "series", "ts", "value", "is_abnormal")
    output_schema = ("reading_id bigint, device string, series string, ts timestamp, value double, "
                     "is_abnormal boolean")

    def start(self, key):
        return {"cursor": None}

    def step(self, key, m, rows):
        device, series = key
        out = []
        for r in rows:
            v = r["value"]
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            flag = r["is_abnormal"]
            flag = None if flag is None or pd.isna(flag) else bool(flag)
            out.append((r["reading_id"], device, series, r["ts_us"], v, flag))
            m["cursor"] = r["ts_us"]
        return out
