"""Stored classifiers, approximate summaries, language and sentiment jobs."""

from __future__ import annotations

import os

import re

import pytest
from pyspark.sql import functions as F
from millrace.operators import text as T
from millrace.plans import documents, loans
from millrace.session import work_dir


def test_loan_scoring_with_a_stored_pipeline(spark, small_dir):
    prepared = loans.prepare_loans(loans.loans(spark, small_dir))
    # A made-up outcome, only to give the stored classifier something to learn.
    labelled = prepared.withColumn("granted", (F.coalesce(F.col("creditscore"), F.lit(0.0)) > 700).cast("int"))
    path = os.path.join(work_dir(spark, "loan_model_test"), "model")
    loans.fit_loan_classifier(labelled, "granted", path)
    scored = loans.score_prepared_loans(loans.prepare_loans(loans.loans(spark, small_dir)), path)
    assert scored.columns == ["loanid", "prediction", "probability"]
    assert scored.count() == prepared.count() == scored.select("loanid").distinct().count()
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_one_loan_is_coded_as_in_the_whole_table(spark, small_dir):
    prepared = loans.prepare_loans(loans.loans(spark, small_dir))
    # A made-up outcome, only to give the stored classifier something to learn.
    labelled = prepared.withColumn("granted", (F.col("term") == "Short Term").cast("int"))
    path = os.path.join(work_dir(spark, "loan_model_single"), "model")
    loans.fit_loan_classifier(labelled, "granted", path)
    whole = {r["loanid"]: r["probability"] for r in loans.score_prepared_loans(prepared, path).collect()}
    pick = prepared.where(F.col("homeownership").isNotNull()).orderBy("loanid").limit(1)
    alone = loans.score_prepared_loans(pick, path).collect()
    assert len(alone) == 1
    assert alone[0]["probability"] == pytest.approx(whole[alone[0]["loanid"]], rel=1e-12)
    # A category never seen at fit time still gets a prediction.
    unseen = loans.score_prepared_loans(pick.withColumn("homeownership", F.lit("Houseboat")), path).collect()
    assert unseen[0]["prediction"] in (0, 1)


def test_approximate_quartiles_within_rank_bound(spark, sf_dir):
    exact = {r["column"]: r for r in loans.describe_numeric(spark, sf_dir).collect()}
    approx = {r["column"]: r for r in loans.describe_numeric_approx(spark, sf_dir).collect()}
    data = loans.loans(spark, sf_dir)
    for col, a in approx.items():
        e = exact[col]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        values = sorted(r[0] for r in data.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, v in enumerate(values) if v == a[key]]
            assert ranks, f"{col} {key} is not a value of the column"
            assert min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_language_detection_agrees_with_recorded_language(spark, sf_dir):
    rows = documents.language_agreement(spark, sf_dir).collect()
    total = sum(r["documents"] for r in rows)
    agreeing = sum(r["documents"] * r["agreement"] for r in rows)
    assert agreeing / total > 0.95


def test_language_without_evidence_is_undetermined(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame([(1, "zorblat quimenka"), (2, "the cat and the dog"), (3, None)],
                               "doc_id long, text string")
    out = {r["doc_id"]: r["language"] for r in T.detect_language(df, "doc_id", "text", {"en": ["the", "and"], "fr": ["le"]}).collect()}
    assert out == {1: "und", 2: "en", 3: "und"}


def test_sentiment_only_for_english(spark):
    df = spark.createDataFrame([(1, "A good and great day", "en"), (2, "un jour bon", "fr"), (3, "plain", "en")],
                               "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in T.sentiment_by_language(
        df, "doc_id", "text", "lang", {"good": (0.7, 0.6), "great": (0.8, 0.75)}).collect()}
    assert out[1]["polarity"] == pytest.approx(0.75) and not out[1]["needs_translation"]
    assert out[2]["needs_translation"] and out[2]["polarity"] is None
    assert out[3]["polarity"] == 0.0 and out[3]["matched"] == 0


def test_most_english_documents_have_a_sentiment(spark, sf_dir):
    lexicon = {r["word"]: r for r in spark.read.parquet(f"{sf_dir}/word_lists.parquet").where("list = 'sentiment'").collect()}
    texts = {r["doc_id"]: r["text"] for r in documents.documents(spark, sf_dir).collect()}
    rows = [r for r in documents.sentiment_by_language(spark, sf_dir).collect() if not r["needs_translation"]]
    assert sum(r["matched"] > 0 for r in rows) > 0.9 * len(rows) > 0
    for r in rows[:200]:
        hits = [lexicon[w] for w in re.findall(r"\w+", (texts[r["doc_id"]] or "").lower()) if w in lexicon]
        assert r["matched"] == len(hits)
        assert r["polarity"] == pytest.approx(sum(h["polarity"] for h in hits) / max(len(hits), 1))
