"""A sensor service read in slices and as a stream.  The services and their readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from millrace.session import work_dir
from millrace.sources.service import register_service

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_slices_hold_every_reading_once(spark):
    class Hourly:
        def readings(self, device, series, start, end):
            if series == "broken" and start.day == 3:
                raise ConnectionError("no answer")
            hours = range(24 * 5)
            return [(h, T + dt.timedelta(hours=h), h / 2) for h in hours if start <= T + dt.timedelta(hours=h) < end]

    register_service(spark, Hourly(), "hourly")
    read = lambda **options: spark.read.format("hourly").options(
        start="2025-01-01T06:00:00", end="2025-01-04T07:30:00+00:00", slice_hours="7", **options).load()
    got = read(mappings='["a:flow", "b:flow"]')
    assert got.rdd.getNumPartitions() == 2 * 11
    expected = {(h, v, (T + dt.timedelta(hours=h)).replace(tzinfo=None), h / 2) for h in range(6, 80) for v in ("a:flow", "b:flow")}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    with pytest.raises(Exception, match="no answer"):
        read(mappings='["a:broken"]').collect()
    left = read(mappings='["a:broken"]', on_failure="skip").collect()
    assert len(left) == 74 - 4 * 7 and {r["ts"].day for r in left} == {1, 2, 4}
    with pytest.raises(Exception, match="device:series"):
        read(mappings='["nocolon"]').collect()


def test_series_advance_at_their_own_speed(spark):
    base = work_dir(spark, "service-stream")
    path = f"{base}/state.json"

    class Feed:
        """Deliveries lie in a file that the test extends between runs."""

        def _rows(self, device, series):
            with open(path) as f:
                return json.load(f).get(f"{device}:{series}", [])

        def latest(self, device, series):
            return len(self._rows(device, series))

        def delivered(self, device, series, after, upto):
            return [(i, T, None if v is None else float(v)) for i, v in enumerate(self._rows(device, series)[after:upto], after + 1)]

    register_service(spark, Feed(), "feed")

    def run(feed):
        with open(path, "w") as f:
            json.dump(feed, f)
        spark.readStream.format("feed").option("mappings", '["a:x", "a:y", "b:x"]').load().writeStream.format("parquet").option(
            "path", f"{base}/out").option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        return sorted((r["data_var"], r["reading_id"], r["value"]) for r in spark.read.parquet(f"{base}/out").collect())

    assert run({"a:x": [1, 2, 3]}) == [("a:x", 1, 1.0), ("a:x", 2, 2.0), ("a:x", 3, 3.0)]
    assert len(run({"a:x": [1, 2, 3], "a:y": [7]})) == 4
    last = run({"a:x": [1, 2, 3, 4], "a:y": [7] * 50, "b:x": [9]})
    assert last == sorted([("a:x", i, float(i)) for i in range(1, 5)] + [("a:y", i, 7.0) for i in range(1, 51)] + [("b:x", 1, 9.0)])
