"""Hand-worked cases for the operators, on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millrace.functions.binning import bin_edges, bin_labelled, bin_ranges
from millrace.functions.cleaning import coerce_numeric, rescale_where
from millrace.functions.timeparse import parse_timestamps_utc
from millrace.operators import cleaning as CL
from millrace.operators import features as FE
from millrace.operators import regression as R
from millrace.operators import series as S
from millrace.operators import text as T
from millrace.operators.windows import DAY_US
from millrace.session import work_dir
from millrace.sources import files

READING = "reading_id bigint, device string, series string, ts timestamp, value double, is_abnormal boolean"
T0 = dt.datetime(2025, 1, 1)


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def at(seconds=0, days=0):
    return T0 + dt.timedelta(seconds=seconds, days=days)


def col_values(df, col, order="id"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_rescale_credit_score(spark):
    df = spark.createDataFrame([(1, 999.0), (2, 1000.0), (3, 7400.0), (4, None)], "id int, x double")
    assert col_values(df.select("id", rescale_where("x", 1000, 10).alias("x")), "x") == [999.0, 100.0, 740.0, None]


def test_median_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None)], "id int, x double")
    assert col_values(CL.impute_median(df, ["x"]), "x") == [1.0, 2.0, 4.0, 10.0, 3.0]


def test_age_bins_right_closed(spark):
    df = spark.createDataFrame([(1, 23), (2, 24), (3, 65), (4, 66), (5, None)], "id int, x int")
    out = df.select("id", bin_edges("x", [23, 30, 37, 44, 51, 58, 65]).alias("b"))
    assert col_values(out, "b") == [0, 1, 6, 7, None]


def test_labelled_bins(spark):
    df = spark.createDataFrame([(1, 0), (2, 25), (3, 26), (4, 100), (5, 101)], "id int, x int")
    out = df.select("id", bin_labelled("x", [0, 25, 50, 75, 100], ["Low", "Okay", "Good", "Great"]).alias("g"))
    assert col_values(out, "g") == [None, "Low", "Okay", "Great", None]


def test_closed_ranges_pass_through(spark):
    df = spark.createDataFrame([(1, 0.25), (2, 0.255), (3, 0.26), (4, 1.0)], "id int, x double")
    bands = [(0.0, 0.25, 1), (0.26, 0.50, 2), (0.51, 0.75, 3), (0.76, 1.0, 4)]
    assert col_values(df.select("id", bin_ranges("x", bands).alias("b")), "b") == [1, 0.255, 2, 4]


def test_quantile_bands_keep_ties_together(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 7)], "id int, x double")
    assert col_values(df.select("id", FE.quantile_band("x", [2, 3, 4, 5]).alias("b")), "b") == [0, 0, 2, 3, 4, 4]


def test_mean_range_normalisation(spark):
    df = spark.createDataFrame([(1, 0.0, 5.0), (2, 10.0, 5.0), (3, 20.0, 5.0)], "id int, x double, c double")
    out = FE.normalize_mean_range(df, ["x", "c"])
    assert col_values(out, "x_norm") == [-0.5, 0.0, 0.5]
    assert col_values(out, "c_norm") == [None, None, None]


def test_coerce_numeric_rejects_money_and_suffixes(spark):
    df = spark.createDataFrame([(1, "12.5"), (2, "$1,234.56"), (3, "NA"), (4, "1d"), (5, "NaN"), (6, " 7 ")],
                               "id int, s string")
    assert col_values(df.select("id", coerce_numeric("s").alias("x")), "x") == [12.5, None, None, None, None, 7.0]


def test_pivot_averages_duplicates(spark):
    from millrace.plans.ingest import pivot_records
    df = spark.createDataFrame([("2025-01-01T00:00:00Z", "a", 1.0), ("2025-01-01 00:00:00", "a", 3.0),
                                ("n/a", "a", 9.0), ("2025-01-01T02:00:00+02:00", "b", 5.0)],
                               "timestamp string, key string, value double")
    rows = pivot_records(df, ["a", "b"]).collect()
    assert len(rows) == 1 and rows[0]["a"] == 2.0 and rows[0]["b"] == 5.0


def test_asof_vectors(spark):
    df = readings(spark, [(1, "d", "a", at(0), 1.0, None), (2, "d", "b", at(1), 5.0, None),
                          (3, "d", "a", at(2), 3.0, True)])
    out = S.align_asof(df, ["a", "b"]).orderBy("reading_id").collect()
    assert [(r["a"], r["b"], r["flagged"]) for r in out] == [(1.0, 5.0, False), (3.0, 5.0, True)]


def test_asof_carries_across_day_buckets(spark):
    df = readings(spark, [(1, "d", "a", at(days=0), 1.0, None), (2, "d", "b", at(days=3), 5.0, None),
                          (3, "d", "a", at(days=9), 3.0, None)])
    out = S.align_asof(df, ["a", "b"]).orderBy("reading_id").collect()
    assert [(r["reading_id"], r["a"], r["b"]) for r in out] == [(2, 1.0, 5.0), (3, 3.0, 5.0)]


def test_interpolated_alignment(spark):
    df = readings(spark, [(1, "d", "a", at(0), 1.0, None), (2, "d", "b", at(10), 5.0, None),
                          (3, "d", "a", at(20), 3.0, None)])
    out = S.align_interpolate(df, ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in out] == [(2.0, 5.0)]


def test_periodic_replay(spark):
    profile = spark.createDataFrame([(0, 7.0, None, None), (1, 8.0, None, None), (2, 9.0, None, None)],
                                    "row_index int, temp double, pressure double, flow double")
    runs = spark.createDataFrame([(1, 2, at(0), at(45)), (2, 0, at(0), at(0)), (3, 0, at(10), at(0))],
                                 "run_id bigint, start_index int, run_start timestamp, run_end timestamp")
    out = S.periodic_extend(runs, profile, 10, 3).orderBy("run_id", "tick").collect()
    assert [(r["run_id"], r["tick"], r["temp"]) for r in out] == [(1, 1, 7.0), (1, 2, 8.0), (1, 3, 9.0), (1, 4, 7.0)]
    assert out[0]["ts"] == at(10)


def test_rolling_stats_one_day(spark):
    df = readings(spark, [(1, "d", "s", at(days=0), 2.0, None), (2, "d", "s", at(days=1), 4.0, None),
                          (3, "d", "s", at(days=2), 8.0, None), (3, "d", "s", at(days=2), 8.0, None)])
    out = S.rolling_stats(df, DAY_US, 2.5, 150).orderBy("reading_id").collect()
    assert [(r["n"], r["mean"], r["std"]) for r in out] == [(1, 2.0, 0.0), (2, 3.0, 1.0), (2, 6.0, 2.0)]
    assert [r["is_abnormal"] for r in out] == [True, False, False]


def test_rolling_stats_equal_times_see_each_other(spark):
    df = readings(spark, [(1, "d", "s", at(0), 1.0, None), (2, "d", "s", at(0), 3.0, None)])
    out = S.rolling_stats(df, DAY_US).collect()
    assert {(r["n"], r["mean"]) for r in out} == {(2, 2.0)}


def test_threshold_and_alternating_marker(spark):
    df = readings(spark, [(i + 1, "d", "s", at(i), v, None) for i, v in enumerate([5.0, 10.0, 20.0, 23.0])])
    th = S.threshold_distance(df, minimum=10, maximum=20).orderBy("reading_id").collect()
    assert [(r["distance"], r["is_abnormal"]) for r in th] == [(-5.0, True), (0.0, False), (0.0, False), (3.0, True)]
    alt = S.alternating_threshold(df, 10, 20).orderBy("reading_id").collect()
    assert [(r["result"], r["is_abnormal"]) for r in alt] == [(-5.0, True), (77.0, False), (0.0, False), (77.0, False)]


def test_ridge_closed_form(spark):
    m = spark.createDataFrame([("d", 2, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, 4.0, 0.0, 8.0)],
                              "device string, n long, m1 double, m2 double, my double, sd1 double, sd2 double, "
                              "sdy double, c11 double, c22 double, c12 double, c1y double, c2y double, cyy double")
    fit = R._fit_from_moments(m.withColumn("my", F.lit(2.0)), 2.0).collect()[0]
    assert fit["beta1"] == pytest.approx(1.0) and fit["beta2"] == pytest.approx(0.0)


def test_ridge_fit_and_metrics_on_two_points(spark):
    train = spark.createDataFrame([("d", -1.0, 0.0, 0.0), ("d", 1.0, 0.0, 4.0)],
                                  "device string, f double, p double, y double")
    m = R._fit_from_moments(R.ridge_moments(train, ["f", "p"], "y"), 2.0).collect()[0]
    assert m["beta1"] == pytest.approx(1.0) and m["my"] == pytest.approx(2.0)


def test_feature_relevance(spark):
    model = spark.createDataFrame([("d", 3.0, -1.0)], "device string, beta_flow double, beta_pressure double")
    out = {r["feature"]: r["relevance"] for r in R.feature_relevance(model).collect()}
    assert out == {"flow": 75.0, "pressure": 25.0}


def test_terms_keep_case_sensitive_stop_words(spark):
    df = spark.createDataFrame([(1, "The the cat.")], "review_id bigint, text string")
    assert [r["term"] for r in T.tokenize_terms(df, "review_id", "text", ["the"]).orderBy("pos").collect()] == [
        "the", "cat."]


def test_naive_bayes_example(spark):
    train = spark.createDataFrame([("Positive", ["good", "good", "fun"]), ("Negative", ["bad"])],
                                  "polarity string, terms array<string>")
    model = T.naive_bayes_fit(train)
    docs = spark.createDataFrame([(1, ["good", "good"]), (2, [])], "id long, terms array<string>")
    out = {r["id"]: r for r in T.naive_bayes_classify(docs, model, "id").collect()}
    assert math.exp(out[1]["log_pos"]) == pytest.approx(0.3) and math.exp(out[1]["log_neg"]) == pytest.approx(0.25)
    assert out[1]["prediction"] == "Positive" and out[2]["prediction"] == "Negative"


def test_dedupe_first_keeps_smallest_order(spark):
    df = spark.createDataFrame([(3, "a", 1.0), (1, "a", 2.0), (2, "b", 3.0)], "row_id long, k string, v double")
    assert sorted((r["k"], r["v"]) for r in CL.dedupe_first(df, ["k"], ["row_id"]).collect()) == [("a", 2.0), ("b", 3.0)]


def test_split_is_stable_and_near_fraction(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "review_id")
    a = df.select("review_id", FE.split_side("review_id").alias("s"))
    b = df.repartition(7).select("review_id", FE.split_side("review_id").alias("s"))
    share = a.where("s = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01
    assert a.exceptAll(b).count() == 0
    other = df.select("review_id", FE.split_side("review_id", seed=1).alias("s"))
    assert a.exceptAll(other).count() > 0


def _brute_asof(rows, series):
    latest, out = {}, []
    for rid, _dev, s, ts, v, flag in sorted(rows, key=lambda r: (r[3], r[0])):
        if s not in series:
            continue
        latest[s] = (v, bool(flag))
        if len(latest) == len(series):
            out.append((rid, ts, [latest[x][0] for x in series], any(latest[x][1] for x in series)))
    return out


def _brute_ridge(window, alpha):
    n = len(window)
    x1 = [w[0] for w in window]
    x2 = [w[1] for w in window]
    y = [w[2] for w in window]
    m1, m2, my = sum(x1) / n, sum(x2) / n, sum(y) / n
    s1 = math.sqrt(sum((a - m1) ** 2 for a in x1) / n) or 1.0
    s2 = math.sqrt(sum((b - m2) ** 2 for b in x2) / n) or 1.0
    z1 = [(a - m1) / s1 for a in x1]
    z2 = [(b - m2) / s2 for b in x2]
    a = sum(p * p for p in z1) + alpha
    d = sum(q * q for q in z2) + alpha
    b = sum(p * q for p, q in zip(z1, z2))
    u = sum(p * (t - my) for p, t in zip(z1, y))
    v = sum(q * (t - my) for q, t in zip(z2, y))
    det = a * d - b * b
    b1, b2 = (d * u - b * v) / det, (a * v - b * u) / det
    return lambda f, p: my + b1 * (f - m1) / s1 + b2 * (p - m2) / s2


def test_adaptive_ridge_carries_its_model_across_a_long_gap(spark):
    # Three vectors, a 30-day silence (longer than the 7-day window and its
    # time bucket), then more readings; one flagged reading and equal times.
    rows, rid = [], 0
    plan = [(0, 0.0, 1.5, 2.0, 10.25, None), (0, 3600, 2.5, 2.5, 12.5, None), (0, 7200, 3.0, 1.0, 11.75, None),
            (0, 7200, 3.5, 1.5, 13.0, True), (30, 0, 4.0, 2.0, 15.5, None), (30, 60, 4.5, 3.0, 17.25, None),
            (31, 0, 5.0, 2.5, 16.0, None)]
    for days, secs, flow, pressure, power, flag in plan:
        for s, v in (("flow", flow), ("pressure", pressure), ("power", power)):
            rid += 1
            rows.append((rid, "d", s, at(secs, days), v, flag if s == "flow" else None))
    got = {r["reading_id"]: r["prediction"] for r in R.ridge_adaptive(readings(spark, rows)).collect()}

    vectors = _brute_asof(rows, ["flow", "pressure", "power"])
    window_us = 7 * DAY_US
    expected, model = {}, None
    for i, (rid_i, ts_i, (f, p, y), flagged) in enumerate(vectors):
        expected[rid_i] = model(f, p) if model else None
        if not flagged:
            lo = ts_i - dt.timedelta(microseconds=window_us)
            window = [vals for _r, ts_j, vals, fl in vectors[:i + 1] if not fl and ts_j >= lo]
            model = _brute_ridge(window, 1.0)
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert (got[k] is None and e is None) or got[k] == pytest.approx(e, rel=1e-9, abs=1e-9), k
    # Vectors after the gap are predicted with the last model fitted before it.
    assert all(got[k] is not None for k, _ts, _v, _f in vectors[1:])


def test_one_hot_wide_keeps_every_category_and_zero_for_missing(spark):
    df = spark.createDataFrame([(1, "Rent"), (2, "Own Home"), (3, None)], "id int, homeownership string")
    vocab = FE.vocabulary_dict(FE.fit_vocabulary(df, ["homeownership"]))
    assert sorted(vocab["homeownership"]) == ["Own Home", "Rent"]
    out = FE.one_hot_wide(df, ["homeownership"], vocab).orderBy("id").collect()
    assert [(r["homeownership_Own Home"], r["homeownership_Rent"]) for r in out] == [(0, 1), (1, 0), (0, 0)]


def test_interpolation_reaches_across_empty_day_buckets(spark):
    # Made-up series: 'a' is silent for ten days while 'b' reports in between.
    rows = [(1, "d", "a", at(days=0), 0.0, None), (2, "d", "b", at(days=1), 1.0, None),
            (3, "d", "b", at(days=4), 4.0, None), (4, "d", "a", at(days=10), 20.0, None),
            (5, "d", "b", at(days=12), 6.0, None), (6, "d", "a", at(days=12), 30.0, None)]
    got = sorted((r["ts"], r["a"], r["b"]) for r in S.align_interpolate(readings(spark, rows), ["a", "b"]).collect())

    def interp(points, t):
        exact = [v for ts, v in points if ts == t]
        if exact:
            return sum(exact) / len(exact)
        before = [(ts, v) for ts, v in points if ts < t]
        after = [(ts, v) for ts, v in points if ts > t]
        if not before or not after:
            return None
        (t0, v0), (t1, v1) = max(before), min(after)
        return v0 + (v1 - v0) * (t - t0).total_seconds() / (t1 - t0).total_seconds()

    a = [(r[3], r[4]) for r in rows if r[2] == "a"]
    b = [(r[3], r[4]) for r in rows if r[2] == "b"]
    axis = sorted({r[3] for r in rows})
    expected = [(t, interp(a, t), interp(b, t)) for t in axis]
    expected = [e for e in expected if e[1] is not None and e[2] is not None]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and g[1] == pytest.approx(e[1], rel=1e-12) and g[2] == pytest.approx(e[2], rel=1e-12)


def test_moments_of_tiny_and_many_large_readings(spark):
    tiny = readings(spark, [(1, "d", "s", at(0), 4e-7, None), (2, "d", "s", at(1), 2e-7, None)])
    assert S.population_moments(tiny).first().std_pop == pytest.approx(1e-7)
    many = spark.range(3_000_000).selectExpr("'d' AS device", "'s' AS series", "101325.5D + id % 2 AS value")
    assert S.population_moments(many).first().var_pop == pytest.approx(0.25)


def test_times_with_long_fractions(spark):
    rows = spark.createDataFrame([("2025-01-24T22:48:29.123456789Z",), ("2025-01-24T22:48:29.5Z",)], "t string")
    got = [r[0].microsecond for r in rows.select(parse_timestamps_utc("t")).collect()]
    assert got == [123456, 500000]


def test_one_hot_takes_any_number_of_categories(spark):
    df = spark.range(10_001).selectExpr("id", "concat('c', id) AS c")
    vocab = FE.fit_vocabulary(df, ["c"])
    assert vocab.count() == 10_001
    one = FE.one_hot_long(df.where("id = 7"), ["id"], ["c"], vocab)
    assert one.agg(F.count("*"), F.sum("indicator")).first() == (10_001, 1)


def test_quoted_csv_keeps_nulls(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "\\N"), (4, "\\\\N"), (None, "a\tb \"q\"\nc"), (6, "N")]
    src, dst = str(tmp_path / "tsv"), str(tmp_path / "csv")
    files.tsv_sink(spark.createDataFrame(rows, "rating int, text string"), src)
    for _ in range(2):
        got = files.tsv_to_csv(spark, src, dst, "rating int, text string").collect()
        assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


def test_replaced_range_keeps_all_other_rows(spark, tmp_path):
    target = str(tmp_path / "t")
    old = [(at(days=d, seconds=s), "old") for d in range(5) for s in (0, 86_399)]
    table = spark.createDataFrame(old, "ts timestamp, v string")
    table.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(target)
    start, end = at(days=1), at(days=3, seconds=3600)
    new = [(at(days=1, seconds=5), "new")]
    S.replace_range(spark.createDataFrame(new, table.schema), target, F.lit(start), F.lit(end))
    got = {(r.ts, r.v) for r in spark.read.parquet(target).collect()}
    assert got == {r for r in old if not start <= r[0] <= end} | set(new)


def test_naive_bayes_without_a_class(spark):
    docs = spark.createDataFrame([(1, ["good"]), (2, [])], "id int, terms array<string>")
    model = T.naive_bayes_fit(spark.createDataFrame([("Positive", ["good", "fine"])], "polarity string, terms array<string>"))
    assert T.naive_bayes_classify(docs, model, "id").count() == 2


def test_rolling_stats_of_tiny_huge_and_constant_values(spark):
    hours = [(0, 4e-7), (23, 2e-7), (70, 1e15), (71, 1e15 + 2), (120, 0.1), (121, 0.1), (122, 0.1), (143, 0.1)]
    start = dt.datetime(2025, 1, 1)
    rows = [(i, "d", "s", start + dt.timedelta(hours=h), v, None, start) for i, (h, v) in enumerate(hours)]
    frame = spark.createDataFrame(rows, "reading_id long, device string, series string, ts timestamp, value double, is_abnormal boolean, arrived timestamp")
    got = {r["reading_id"]: (r["n"], r["mean"], r["std"]) for r in S.rolling_stats(frame).collect()}
    assert got[1] == (2, pytest.approx(3e-7, rel=1e-12), pytest.approx(1e-7, rel=1e-12))
    assert got[3] == (2, 1e15 + 1, 1.0)
    assert got[7] == (4, 0.1, 0.0)


def test_asof_vectors_drop_stale_members_across_days(spark):
    start = dt.datetime(2025, 1, 1)
    plan = [(0, "a", 1.0), (1, "b", 2.0), (3, "a", 3.0), (30, "a", 4.0), (31, "b", 5.0), (52, "b", 6.0), (54, "a", 7.0)]
    rows = [(i, "d", s, start + dt.timedelta(hours=h), v, None, start) for i, (h, s, v) in enumerate(plan)]
    frame = spark.createDataFrame(rows, "reading_id long, device string, series string, ts timestamp, value double, is_abnormal boolean, arrived timestamp")
    got = lambda hours: sorted((r["reading_id"], r["a"], r["b"]) for r in S.align_asof(
        frame, ["a", "b"], tolerance_us=hours and hours * 3_600_000_000).collect())
    assert got(None) == [(1, 1.0, 2.0), (2, 3.0, 2.0), (3, 4.0, 2.0), (4, 4.0, 5.0), (5, 4.0, 6.0), (6, 7.0, 6.0)]
    assert got(2) == [(1, 1.0, 2.0), (2, 3.0, 2.0), (4, 4.0, 5.0), (6, 7.0, 6.0)]
    assert got(22) == [(1, 1.0, 2.0), (2, 3.0, 2.0), (4, 4.0, 5.0), (5, 4.0, 6.0), (6, 7.0, 6.0)]


def test_projection_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert CL.project(df, keep=["c", "a"]).columns == ["c", "a"]
    assert CL.project(df, drop=["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError, match="nope"):
        CL.project(df, keep=["nope"])


def test_standardized_columns_have_unit_spread(spark):
    df = spark.createDataFrame([("x", 1.0, 5.0), ("x", 3.0, 5.0), ("y", 7.0, 1.0), ("y", None, 2.0)], "g string, v double, w double")
    grouped = sorted((r["g"], r["v"], r["w"]) for r in FE.standardize(df, ["v", "w"], ["g"]).where("v is not null").collect())
    assert grouped == [("x", -1.0, 0.0), ("x", 1.0, 0.0), ("y", 0.0, -1.0)]
    whole = [r["v"] for r in FE.standardize(df, ["v"]).orderBy("v").collect()]
    assert whole[0] is None and sum(whole[1:]) == pytest.approx(0) and sum(v * v for v in whole[1:]) == pytest.approx(3)


def test_json_readings_come_with_their_file(spark):
    path = work_dir(spark, "json-readings") + "/drop"
    rows = [("2025-01-01T00:00:00Z", "k", 1.5), (None, "k", None)]
    spark.createDataFrame(rows, "timestamp string, key string, value double").coalesce(1).write.option("ignoreNullFields", False).json(path)
    got = files.json_readings_scan(spark, path).collect()
    assert {tuple(r)[:3] for r in got} == set(rows)
    assert all(r["source_file"].endswith(".json") and r["file_modified"] is not None for r in got)
