"""Pages survive the round trip through WARC files; the merged index is in order."""

from __future__ import annotations

import base64
import hashlib
import heapq
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm import archives

SCHEMA = "page_id long, url string, html string, payload int"


def pages(spark):
    """Made-up pages: equal payloads, white space, text that looks like a record, and odd rows."""
    fake = f"{archives.VERSION}\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = ["<p>é 日本</p>", "", None, "\r\n\r\n", "a\nb\r\n", fake, fake * 3, " x ", "\n", "z" * 100_000, "\0\t"]
    rows = [(i, f"https://www.site{i % 7}.example.com:80/{i % 3}?q={i}#top", payloads[i % len(payloads)], 1) for i in range(60)]
    rows += [(None, None, "<p>only</p>", 1), (70, "not a url", "<p>own</p>", 1), (71, "http://a.example/\r\nx", None, 1),
             (72, "", "<p>twice</p>", 1), (72, "", "<p>twice</p>", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("least", [0, 5])
@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, tmp_path, least, compression):
    docs = pages(spark)
    at = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))
    mark = archives.write_archives(docs.repartition(3), str(tmp_path / "w"), at, least, compression=compression)
    got = archives.read_archives(spark, str(tmp_path / "w"), mark).collect()
    rows = [(r.page_id, r.url, r.html or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, _, html in rows:
        groups[html].append(-1 if i is None else i)
    expected = Counter()
    for i, url, html in rows:
        data, kept = html.encode(), max(groups[html])
        again = len(data) >= least and i != kept and not (i is None and kept == -1)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[i, (url or "").replace("\r", "%0D").replace("\n", "%0A") or None, "revisit" if again else "response",
                 kept if again else None, None if again else html, len(data), digest] += 1
    assert Counter((r.page_id, r.url, r.record_type, r.refers_to, r.payload, r.payload_bytes, r.payload_digest) for r in got) == expected


def test_files_are_warc(spark, tmp_path):
    docs = pages(spark).where("page_id in (0, 11)").coalesce(1)
    archives.write_archives(docs, str(tmp_path / "w"), F.timestamp_seconds("page_id"), compression="none")
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    types = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n")
        length = int(fields[b"Content-Length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        types.append(fields[b"WARC-Type"])
        data = rest[length + 4:]
    assert sorted(types) == [b"response", b"revisit"]


def test_url_keys(spark):
    urls = {"https://u:p@www.Blog.example.com:8080/a?b#c": "com,example,blog)/a?b", "http://x.example": "example,x)/",
            "http://x.example?q": "example,x)?q", "plain": "plain", None: ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("k", archives.url_key(F.col("url")))
    assert {r.url: r.k for r in rows.collect()} == urls


def test_loser_tree_merges_like_heapq():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.randint(0, 20) for _ in range(rng.randint(0, 12))) for _ in range(k)]
        assert list(archives.merge_runs(runs, lambda x: x)) == list(heapq.merge(*runs))


def test_merged_index_is_in_order(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_ROWS", 40)
    rng = random.Random(2)
    rows = [(rng.choice(["", "a", "b", "hot", "hot", "hot"]), rng.randint(0, 50), None if i == 3 else i, "x") for i in range(900)]
    captures = spark.createDataFrame(rows, "url_key string, captured_at long, page_id long, position string").repartition(5)
    captures = captures.withColumn("captured_at", F.timestamp_seconds("captured_at"))
    got = archives.merge_index(captures).withColumn("captured_at", F.unix_seconds("captured_at")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(900))
    assert [tuple(r)[1:] for r in got] == sorted((r[:3] for r in rows), key=lambda r: (r[0], r[1], r[2] if r[2] is not None else -1))
    assert archives.merge_index(captures.where("false")).count() == 0
