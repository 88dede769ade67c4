"""Classifiers learned from known outcomes, judged on held-out rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.plans import loans, scoring_calls
from millrace.session import work_dir


def accuracy(rows, truth, probability):
    right = [(r[probability] > 0.5) == r[truth] for r in rows]
    share = sum(r[truth] for r in rows) / len(rows)
    return sum(right) / len(right), max(share, 1 - share)


def test_loan_grants_are_learned(spark, data_dirs):
    out, path = work_dir(spark, "grants"), os.path.join(data_dirs, "sf0.1")
    rows = loans.loan_grant_model(spark, path, out).collect()
    assert len(rows) == len({r["loanid"] for r in rows}) == loans.loans(spark, path).select("loanid").distinct().count()
    assert all(r["probability"] is not None and r["prediction"] == (r["probability"] > 0.5) for r in rows)
    assert all((r["role"] == "open") == (r["granted"] is None) for r in rows)
    test = [r for r in rows if r["role"] == "test"]
    got, commoner = accuracy(test, "granted", "probability")
    assert len(test) >= 300 and got >= commoner + 0.1
    report = spark.read.parquet(f"{out}/accuracy").first()
    assert (report["rows"], report["accuracy"], report["commoner"]) == (len(test), pytest.approx(got), pytest.approx(commoner))
    prepared = loans.prepare_loans(loans.loans(spark, path)).limit(5)
    again = {r["loanid"]: r["probability"] for r in loans.score_prepared_loans(prepared, f"{out}/model").collect()}
    first = {r["loanid"]: r["probability"] for r in rows}
    assert again == {k: pytest.approx(first[k]) for k in again}


def test_roles_don_t_depend_on_other_loans(spark, small_dir, sf_dir):
    role = lambda path: {r["loanid"]: r["role"] for r in loans.loan_grant_model(spark, path).where("role != 'open'").collect()}
    a, b = role(small_dir), role(sf_dir)
    assert all(a[k] == b[k] for k in a.keys() & b.keys())


def test_loan_score_uses_the_stored_classifier(spark, small_dir):
    scored = loans.loan_score(spark, small_dir)
    decisions = spark.read.parquet(f"{small_dir}/loan_decisions.parquet").join(loans.loans(spark, small_dir), "row_id").select("loanid", "granted")
    rows = scored.join(decisions, "loanid").where("granted is not null").collect()
    got, commoner = accuracy(rows, "granted", "probability")
    assert got > commoner
    assert scored.count() == loans.loans(spark, small_dir).select(F.col("loanid")).distinct().count()


def test_student_classes_are_learned(spark, data_dirs):
    out, path = work_dir(spark, "students"), os.path.join(data_dirs, "sf0.1")
    rows = scoring_calls.student_class_model(spark, path, out).collect()
    assert len(rows) == len({(r["source"], r["id"], r["pos"]) for r in rows})
    assert {r["prediction"] for r in rows} == {"H", "M", "L"}
    students = [r for r in rows if r["source"] == "student"]
    assert all((r["held_out"] is None) == (r["label"] is None) and r["remote"] is None for r in students)
    test = [r for r in students if r["held_out"]]
    commonest = max(sum(r["label"] == c for r in test) for c in "HML") / len(test)
    assert abs(len(test) / len(students) - 0.2) < 0.05
    assert sum(r["prediction"] == r["label"] for r in test) / len(test) >= commonest + 0.2
    calls = [r for r in rows if r["source"] == "call" and r["label"] is not None]
    report = spark.read.parquet(f"{out}/accuracy").first()
    assert report["rows"] == len(calls)
    assert report["remote"] == pytest.approx(sum(r["remote"] == r["label"] for r in calls) / len(calls))
    assert report["prediction"] == pytest.approx(sum(r["prediction"] == r["label"] for r in calls) / len(calls))
