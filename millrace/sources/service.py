"""A sensor service as a Spark data source, for batch reads and as a stream.

A service is any picklable object with two methods, which tasks call:

* ``readings(device, series, start, end)``: rows (reading_id, ts, value) with
  ``start <= ts < end``;
* ``delivered(device, series, after, upto)``: rows whose delivery number n has
  ``after < n <= upto``, and ``latest(device, series)``: the newest such number
  (0: none yet).  Only streams need these two.

    register_service(spark, service)
    spark.read.format("sensors").option("mappings", '["pump-1:flow"]').option(
        "start", "2025-01-01").option("end", "2025-02-01").load()
    spark.readStream.format("sensors").option("mappings", '["pump-1:flow"]').load()

Naive times are UTC.  Each series and slice of ``slice_hours`` (24) is read by a task of its own.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from millrace.sources.sensor import parse_mappings

SCHEMA = "reading_id bigint, data_var string, ts timestamp, value double"


@dataclass
class Part(InputPartition):
    """What one task fetches: a slice of time, or a run of delivery numbers."""

    data_var: str
    device: str
    series: str
    low: object
    high: object


def _mappings(options: Mapping[str, str]) -> list[tuple[str, str, str]]:
    return parse_mappings(json.loads(options["mappings"]))


def _time(text: str) -> dt.datetime:
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


class ServiceReader(DataSourceReader):
    """Slices of each series; ``on_failure`` says whether a slice that can't be fetched fails the job or is left out."""

    def __init__(self, service, options: Mapping[str, str]):
        self.service, self.mappings = service, _mappings(options)
        self.start, self.end = _time(options["start"]), _time(options["end"])
        self.step = dt.timedelta(hours=float(options.get("slice_hours", "24")))
        self.on_failure = options.get("on_failure", "fail")
        if self.on_failure not in ("fail", "skip") or self.step <= dt.timedelta(0):
            raise ValueError("on_failure must be 'fail' or 'skip', and slice_hours above 0")

    def partitions(self) -> list[Part]:
        parts, low = [], self.start
        while low < self.end:
            high = min(low + self.step, self.end)
            parts += [Part(*mapping, low, high) for mapping in self.mappings]
            low = high
        return parts

    def read(self, part: Part) -> Iterator[tuple]:
        try:
            # Whole before the first row leaves, so a skipped slice leaves nothing behind.
            rows = list(self.service.readings(part.device, part.series, part.low, part.high))
        except Exception:
            if self.on_failure == "fail":
                raise
            rows = []
        for reading_id, ts, value in rows:
            yield reading_id, part.data_var, ts, value


class ServiceStream(DataSourceStreamReader):
    """New deliveries of each series, with an offset for each, so that slow and fast series don't hold each other up."""

    def __init__(self, service, options: Mapping[str, str]):
        self.service, self.mappings = service, _mappings(options)

    def initialOffset(self) -> dict:
        return {data_var: 0 for data_var, _, _ in self.mappings}

    def latestOffset(self) -> dict:
        return {data_var: int(self.service.latest(device, series)) for data_var, device, series in self.mappings}

    def partitions(self, start: dict, end: dict) -> list[Part]:
        # A series added since the last run starts from its first delivery.
        return [Part(*mapping, start.get(mapping[0], 0), end[mapping[0]])
                for mapping in self.mappings if end.get(mapping[0], 0) > start.get(mapping[0], 0)]

    def read(self, part: Part) -> Iterator[tuple]:
        for reading_id, ts, value in self.service.delivered(part.device, part.series, part.low, part.high):
            yield reading_id, part.data_var, ts, value


def register_service(spark: SparkSession, service, name: str = "sensors") -> None:
    """Make ``service`` readable as format ``name`` in this session."""

    class ServiceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> ServiceReader:
            return ServiceReader(service, self.options)

        def streamReader(self, schema) -> ServiceStream:
            return ServiceStream(service, self.options)

    spark.dataSource.register(ServiceSource)
