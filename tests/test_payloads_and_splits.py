"""Scoring request encoding against a brute-force build, and the stable review split."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.operators import features as FE
from millrace.plans import reviews, scoring_calls

PAYLOAD_COLUMNS = ["CustomerID", "YearlyIncome", "TotalChildren", "HomeOwnerFlag"]


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def _brute_payloads(path: str, batch_size: int) -> dict[int, tuple[int, dict]]:
    buyers = pd.read_parquet(path, columns=PAYLOAD_COLUMNS).sort_values("CustomerID").reset_index(drop=True)
    out = {}
    for start in range(0, len(buyers), batch_size):
        chunk = buyers.iloc[start:start + batch_size]
        body = {c: [_cell(v) for v in chunk[c].astype(object)] for c in PAYLOAD_COLUMNS}
        out[start // batch_size] = (len(chunk), body)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_payload_matches_a_brute_force_build(spark, data_dirs, folder):
    data_dir = os.path.join(data_dirs, folder)
    got = {r["batch"]: (r["rows"], json.loads(r["body"]))
           for r in scoring_calls.encode_payload(spark, data_dir).collect()}
    expected = _brute_payloads(os.path.join(data_dir, "buyer_profiles.parquet"), 100)
    assert got.keys() == expected.keys()
    for batch, (rows, body) in expected.items():
        assert got[batch][0] == rows
        for c in PAYLOAD_COLUMNS:
            left, right = got[batch][1][c], body[c]
            assert len(left) == len(right)
            assert all((a is None and b is None) or a == pytest.approx(b) for a, b in zip(left, right))


def test_review_split_is_stable_and_disjoint(spark, sf_dir):
    base = {r["review_id"]: r["side"] for r in reviews.review_split(spark, sf_dir).collect()}
    assert set(base.values()) <= {"train", "test"}
    raw = reviews.reviews(spark, sf_dir)
    # Made-up extra reviews and a different partitioning never move an existing review.
    extra = spark.range(10_000_000, 10_000_500).select(F.col("id").alias("review_id"))
    moved = (raw.select("review_id").unionByName(extra).repartition(13)
             .select("review_id", FE.split_side("review_id", 0.2, 0).alias("side")))
    again = {r["review_id"]: r["side"] for r in moved.collect()}
    assert all(again[k] == v for k, v in base.items())
    other_seed = {r["review_id"]: r["side"] for r in reviews.review_split(spark, sf_dir, seed=1).collect()}
    assert other_seed != base


def test_split_share_is_close_to_the_fraction(spark):
    # Made-up keys: 50,000 ids give a share within 0.01 of the fraction.
    ids = spark.range(1, 50_001).select(F.col("id").alias("review_id"))
    share = ids.select(F.avg((FE.split_side("review_id", 0.2, 0) == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01
