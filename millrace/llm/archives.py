"""Web pages as WARC archives, and one ordered index over their captures.

Pages with equal payloads are stored once: the capture with the largest id is
the ``response``, the others are ``revisit`` records that name it.  Archives
are written and read with Spark's text source, so they can lie in any storage
that Spark reaches and large files are read in parts.  Every record opens with
the run's own mark, a random field that no payload can contain by chance; the
reader splits at it.

The index is merged externally: every batch of captures is sorted into a run,
runs are cut at common boundaries, and a loser tree merges the slices of each
key range.  The ranges in order are the capture histories of all URLs, sorted
by URL key and time.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.groups import starts, whole_groups
from millrace.session import materialize

CRLF = "\r\n"
VERSION = "WARC/1.1"
MARK = "Archive-Run"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures that one range of the merged index holds, about, and the most ranges there are.
RANGE_ROWS, MOST_RANGES = 50_000, 10_000
KEYS = ["url_key", "captured_at", "page_id"]


def payload_digest(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digest = F.sha1(text.cast("binary"))
    groups = (F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A sort key that brings a site's pages together: ``com,example,blog)/path?query``.

    Scheme, user, ``www.``, port and fragment don't count.  What isn't a URL
    is its own key, and null an empty one.
    """
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?(?:www\.)?([^/:?#]+)(?::\d+)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    path = F.regexp_extract(url, pattern, 2)
    return F.coalesce(F.when(url.rlike(pattern), F.concat(host, F.lit(")"), F.when(path == "", "/").otherwise(path)))
                      .otherwise(url), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured_at: Column, least: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html", compression: str = "gzip") -> str:
    """Write one record per page under ``path`` and return the run's mark, which ``read_archives`` needs.

    Payloads of at least ``least`` bytes that are equal share one response. A
    null html is an empty payload; a null URL leaves its field out; line ends
    in a URL are percent-encoded.  A null id is smaller than all others, and a
    row that repeats whole is the same kind of record again.
    """
    mark = uuid.uuid4().hex
    html = F.coalesce(F.col(f"`{html_column}`").cast("string"), F.lit(""))
    url = F.replace(F.replace(F.col(f"`{url_column}`").cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(f"`{id_column}`").cast("long").alias("id"), url.alias("url"), html.alias("html"),
                        captured_at.alias("at"), payload_digest(html).alias("digest"))
    shared = rows.groupBy(F.col("digest").alias("d")).agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    size = F.octet_length("html")
    again = (F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept")) & (size >= least))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP), size.cast("string"), F.lit(CRLF * 2), F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"{VERSION}{CRLF}{MARK}: {mark}{CRLF}"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.col("id"))), field("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", F.col("url")), F.lit("")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(field("WARC-Refers-To", name(F.col("kept"))), F.lit(f"WARC-Profile: {PROFILE}{CRLF}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        field("Content-Length", F.octet_length("block").cast("string")), F.lit(CRLF), "block", F.lit("\r\n\r"))
    (rows.join(shared, F.col("digest") == F.col("d"), "left").withColumn("block", block).select(record.alias("value"))
     .write.option("compression", compression).option("lineSep", "\n").text(path))
    return mark


def read_archives(spark: SparkSession, path: str, mark: str) -> DataFrame:
    """The captures of a run: page_id, url, captured_at, record_type, refers_to, payload, payload_bytes, payload_digest.

    A response's digest and size are taken from its payload as read, a
    revisit's from its header, and its payload is null.
    """
    lines = spark.read.option("lineSep", f"{VERSION}{CRLF}{MARK}: {mark}{CRLF}").text(path).where("value != ''")
    head = F.substring_index("value", CRLF * 2, 1)
    body = F.substr("value", F.length("head") + 5)
    http = F.substring_index("body", CRLF * 2, 1)
    field = lambda name, pattern="(.*)": F.nullif(F.regexp_extract("head", f"(?m)^{name}: {pattern}\r?$", 1), F.lit(""))
    payload = F.substr("body", F.length("http") + 5, F.length("body") - F.length("http") - 8)
    revisit = F.col("record_type") == "revisit"
    return (lines.withColumn("head", head).withColumn("body", body).withColumn("http", http)
            .withColumn("record_type", field("WARC-Type")).withColumn("payload", F.when(~revisit, payload))
            .select(field("WARC-Record-ID", "<urn:page:(.*)>").cast("long").alias("page_id"),
                    field("WARC-Target-URI").alias("url"), F.to_timestamp(field("WARC-Date")).alias("captured_at"), "record_type",
                    field("WARC-Refers-To", "<urn:page:(.*)>").cast("long").alias("refers_to"), "payload",
                    F.when(revisit, F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long")).otherwise(
                        F.octet_length("payload").cast("long")).alias("payload_bytes"),
                    F.when(revisit, field("WARC-Payload-Digest", "sha1:(.*)")).otherwise(
                        payload_digest(F.col("payload"))).alias("payload_digest")))


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted lists with a loser tree: each item costs one comparison per level.

    Inner nodes hold the run that lost there; the winner's next item only has
    to meet the losers on its own way up.  Equal items keep the runs' order.
    """
    k = len(runs)
    keys = [[*((0, key(x)) for x in run), (1,)] for run in runs]
    at, losers = [0] * k, [0] * k
    before = lambda a, b: (keys[a][at[a]], a) < (keys[b][at[b]], b)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        losers[node], winner = (b, a) if before(a, b) else (a, b)
        return winner

    winner = play(1) if k else 0
    while k and at[winner] < len(runs[winner]):
        yield runs[winner][at[winner]]
        at[winner] += 1
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _comparable(capture: dict) -> tuple:
    """A capture's key with nulls first."""
    return tuple((False,) if capture[k] is None else (True, capture[k]) for k in KEYS)


def _runs(bounds: list[tuple]):
    """Sorts each batch into a run and cuts it where the ranges meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = sorted(batch.to_pylist(), key=_comparable)
            cuts = [0, *(bisect_left(captures, b, key=_comparable) for b in bounds), len(captures)]
            filled = [(i, captures[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in filled], pa.int32()),
                pa.array([own for _, own in filled], pa.list_(pa.struct(list(batch.schema))))], ["range", "run"])
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of each range and numbers its captures."""
    for table in whole_groups(batches, ["range"], rows=1):
        edges = [*starts(table, ["range"]).tolist(), table.num_rows]
        for a, b in zip(edges, edges[1:]):
            runs = table.column("run").slice(a, b - a).to_pylist()
            merged = pa.array(list(merge_runs(runs, _comparable)), table.schema.field("run").type.value_type)
            yield pa.RecordBatch.from_arrays(
                [pa.array([table.column("range")[a].as_py()] * len(merged), pa.int32()), pa.array(range(len(merged)), pa.int64()),
                 *merged.flatten()], ["range", "nth", *(f.name for f in merged.type)])


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures in one order: ``position`` counts from 0 by URL key, time and page id, nulls first.

    ``captures`` has ``url_key``, ``captured_at`` and ``page_id``; its other
    columns are carried along.  Captures equal in all three stand next to each
    other in any order.
    """
    captures = materialize(captures.drop("position", "range", "nth"))
    n = captures.count()
    ranges = min(MOST_RANGES, max(1, math.ceil(n / RANGE_ROWS)))
    seen: list[tuple] = []
    if ranges > 1:
        # About twenty captures for each range say where the ranges meet.
        some = captures.where(F.pmod(F.xxhash64(*KEYS), F.lit(max(1, n // (20 * ranges)))) == 0).select(*KEYS)
        # Read as Arrow, like the runs, so that times compare with theirs.
        seen = sorted(map(_comparable, some.limit(40 * ranges).toArrow().to_pylist()))
    bounds = [seen[len(seen) * i // ranges] for i in range(1, ranges)] if seen else []
    fields = [(f"`{f.name}`", f.dataType.simpleString()) for f in captures.schema]
    runs = captures.mapInArrow(_runs(bounds), f"range int, run array<struct<{', '.join(map(': '.join, fields))}>>")
    merged = materialize(runs.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(
        _merged, f"range int, nth long, {', '.join(map(' '.join, fields))}"))
    sizes = merged.groupBy("range").agg(F.count("*").alias("n")).orderBy("range").collect()
    firsts = zip((r["range"] for r in sizes), accumulate((r["n"] for r in sizes), initial=0))
    firsts = captures.sparkSession.createDataFrame(list(firsts), "range int, first long")
    return merged.join(F.broadcast(firsts), "range").select(
        (F.col("first") + F.col("nth")).alias("position"), *(f"`{c}`" for c in captures.columns))
