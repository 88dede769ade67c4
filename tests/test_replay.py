"""Backfills of adaptive models against runs over all history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.windows import DAY_US
from millrace.operators.replay import replay_starts
from millrace.plans import models
from millrace.session import work_dir

SCHEMA = "reading_id long, device string, series string, ts timestamp, value double, is_abnormal boolean, arrived timestamp"


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up devices: busy, silent for weeks before the range, flagged before it, and new in it."""
    rng, start, rows = random.Random(6), dt.datetime(2025, 1, 1), []
    for device, days in {"busy": range(80), "silent": [*range(5), *range(41, 46)], "flagged": range(80), "new": range(41, 60), "rare": range(0, 80, 14)}.items():
        for day in days:
            for series in ("inlet_temp", "outlet_temp", "flow", "pressure", "power"):
                if device == "rare" and series == "inlet_temp" and day > 12:
                    continue
                for _ in range(2):
                    rows.append((len(rows), device, series, start + dt.timedelta(days=day, seconds=rng.randrange(86_400)), rng.gauss(50, 9),
                                 True if device == "flagged" and 15 < day < 43 else None, start))
    return spark.createDataFrame(rows, SCHEMA)


def values(df):
    return {r["reading_id"]: (r["device"], r["ts"], r["model"], pytest.approx(r["value"]) if r["value"] is not None else None, r["is_abnormal"])
            for r in df.collect()}


def test_equals_a_full_run_and_keeps_other_rows(spark, readings):
    whole = models.backfill_adaptive(readings, work_dir(spark, "whole") + "/t", "2025-01-01T00:00:00Z", "2025-12-31T00:00:00Z").collect()
    table = work_dir(spark, "parts") + "/t"
    edges = ["2025-02-10T06:00:00Z", "2025-02-12T12:00:00Z", "2025-02-14T00:00:00Z"]
    before = lambda t: (dt.datetime.fromisoformat(t) - dt.timedelta(microseconds=1)).isoformat()
    for a, b in zip(edges, edges[1:]):
        models.backfill_adaptive(readings, table, a, before(b))
    low, high = (dt.datetime.fromisoformat(t).replace(tzinfo=None) for t in (edges[0], edges[2]))
    expected = {r["reading_id"]: (r["device"], r["ts"], r["model"], r["value"], r["is_abnormal"]) for r in whole if low <= r["ts"] < high}
    got = values(spark.read.parquet(table))
    assert {r[0] for r in expected.values()} == {"busy", "silent", "flagged", "new", "rare"}
    assert got == expected


def test_reads_little_history_where_it_suffices(spark, readings):
    start, end = F.to_timestamp(F.lit("2025-02-11T00:00:00Z")), F.to_timestamp(F.lit("2025-02-12T00:00:00Z"))
    since = {r["device"]: r["since"] for r in replay_starts(readings, ["inlet_temp", "outlet_temp"], start, end, 7 * DAY_US).collect()}
    assert since["busy"] == dt.datetime(2025, 1, 28)
    assert since["flagged"] < dt.datetime(2025, 1, 15) and since["silent"] < dt.datetime(2025, 1, 2)
