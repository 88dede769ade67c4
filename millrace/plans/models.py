"""Per-device models over sensor readings: alignment, Gaussian deviation and ridge regression.

Static fits train on unflagged readings aligned by linear interpolation;
scoring and adaptive models walk as-of vectors in (ts, reading_id) order.
Fitted models are stored as small Parquet tables under the session's shared
folder and read back, so scoring never depends on recomputing the fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import anomaly as A
from millrace.operators import regression as R
from millrace.operators.drivers import series_drivers
from millrace.operators.replay import replayed
from millrace.operators import series as S
from millrace.operators.windows import DAY_US
from millrace.plans.sensors import READINGS_CTE, valued
from millrace.session import work_dir

FEATURE, REFERENCE = "outlet_temp", "inlet_temp"
RIDGE_FEATURES, RIDGE_TARGET = ("flow", "pressure"), "power"


def store_model(spark: SparkSession, model: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a model table as Parquet and return it read back from storage."""
    path = path or f"{work_dir(spark, name)}/model"
    model.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def asof_sql(series: list[str], source: str = "v") -> str:
    cols = []
    for s in series:
        cols.append(f"last_value(CASE WHEN series = '{s}' THEN value END IGNORE NULLS) OVER w AS {s}")
        cols.append(f"last_value(CASE WHEN series = '{s}' THEN coalesce(is_abnormal, false) END IGNORE NULLS) OVER w AS {s}_f")
    names = ", ".join(f"'{s}'" for s in series)
    complete = " AND ".join(f"{s} IS NOT NULL" for s in series)
    flagged = " OR ".join(f"{s}_f" for s in series)
    return f"""
, asof_all AS (
  SELECT reading_id, device, ts, {', '.join(cols)}
  FROM {source} WHERE series IN ({names})
  WINDOW w AS (PARTITION BY device ORDER BY ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
, vec AS (SELECT reading_id, device, ts, {', '.join(series)}, ({flagged}) AS flagged FROM asof_all WHERE {complete})
"""


def interp_sql(series: list[str], source: str) -> str:
    names = ", ".join(f"'{s}'" for s in series)
    pivots = ", ".join(f"avg(value) FILTER (WHERE series = '{s}') AS {s}_o" for s in series)
    wins = []
    for s in series:
        wins += [f"last_value(CASE WHEN {s}_o IS NOT NULL THEN epoch_us(ts) END IGNORE NULLS) OVER wu AS {s}_pt",
                 f"last_value({s}_o IGNORE NULLS) OVER wu AS {s}_pv",
                 f"first_value(CASE WHEN {s}_o IS NOT NULL THEN epoch_us(ts) END IGNORE NULLS) OVER wd AS {s}_nt",
                 f"first_value({s}_o IGNORE NULLS) OVER wd AS {s}_nv"]
    outs = [f"coalesce({s}_o, CASE WHEN {s}_nt = {s}_pt THEN {s}_pv ELSE {s}_pv + ({s}_nv - {s}_pv) * "
            f"(CAST(epoch_us(ts) - {s}_pt AS DOUBLE) / CAST({s}_nt - {s}_pt AS DOUBLE)) END) AS {s}"
            for s in series]
    ok = " AND ".join(f"{s}_pt IS NOT NULL AND {s}_nt IS NOT NULL" for s in series)
    return f"""
, pts AS (SELECT device, ts, {pivots} FROM {source} WHERE series IN ({names}) GROUP BY device, ts)
, nb AS (SELECT device, ts, {', '.join(s + '_o' for s in series)}, {', '.join(wins)} FROM pts
  WINDOW wu AS (PARTITION BY device ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY device ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
, aligned AS (SELECT device, ts, {', '.join(outs)} FROM nb WHERE {ok})
"""


UNFLAGGED_CTE = ", u AS (SELECT * FROM v WHERE is_abnormal IS NOT TRUE)"

# ---------------------------------------------------------------- alignment

ALIGN_ASOF_SQL = READINGS_CTE + asof_sql(["flow", "pressure", "power"]) + "SELECT * FROM vec"


def align_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronised flow, pressure and power vectors per device from separately arriving readings."""
    return S.align_asof(valued(spark, data_dir), ["flow", "pressure", "power"])


ALIGN_INTERPOLATE_SQL = READINGS_CTE + interp_sql(["flow", "pressure"], "v") + "SELECT * FROM aligned"


def align_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow and pressure of each device on one time axis by linear interpolation."""
    return S.align_interpolate(valued(spark, data_dir), ["flow", "pressure"])


# ---------------------------------------------------------------- Gaussian deviation

_GAUSSIAN_MODEL = READINGS_CTE + UNFLAGGED_CTE + interp_sql([FEATURE, REFERENCE], "u") + f"""
, model AS (SELECT device, count(*) AS n, sqrt(avg(({FEATURE} - {REFERENCE}) * ({FEATURE} - {REFERENCE}))) AS sigma
            FROM aligned GROUP BY device)
"""

GAUSSIAN_FIT_SQL = _GAUSSIAN_MODEL + "SELECT device, n, sigma FROM model"


def gaussian_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per-device RMS deviation of outlet around inlet temperature, stored as a model table."""
    model = A.gaussian_fit(valued(spark, data_dir), FEATURE, REFERENCE)
    return store_model(spark, model, "gaussian_fit", model_path)


DRIFT_DAYS = 14

TEMPERATURE_DRIFT_SQL = _GAUSSIAN_MODEL + f"""
, newest AS (SELECT device, max(ts) AS newest FROM v WHERE series IN ('{FEATURE}', '{REFERENCE}') GROUP BY device)
, lately AS (WITH u2 AS (SELECT u.* FROM u JOIN newest ON u.device = newest.device WHERE ts >= newest - INTERVAL {DRIFT_DAYS} DAY)
  {interp_sql([FEATURE, REFERENCE], "u2")}
  SELECT device, count(*) AS recent_n, sqrt(avg(({FEATURE} - {REFERENCE}) * ({FEATURE} - {REFERENCE}))) AS recent_sigma
  FROM aligned GROUP BY device)
SELECT model.device, sigma, coalesce(recent_n, 0) AS recent_n, recent_sigma, CASE WHEN sigma <> 0 THEN recent_sigma / sigma END AS ratio
FROM model LEFT JOIN lately ON model.device = lately.device
"""


def temperature_drift(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each device's temperature spread over its last 14 days against that over all its history.

    A ratio well above 1 means that outlet temperature has begun to stray from
    inlet temperature.  The model refitted on the recent readings is stored.
    """
    pair = valued(spark, data_dir).where(F.col("series").isin(FEATURE, REFERENCE))
    recent = A.gaussian_fit(pair, FEATURE, REFERENCE, days=DRIFT_DAYS)
    recent = store_model(spark, recent, "temperature_drift", model_path).select(
        "device", F.col("n").alias("recent_n"), F.col("sigma").alias("recent_sigma"))
    whole = A.gaussian_fit(pair, FEATURE, REFERENCE).select("device", "sigma")
    return whole.join(recent, "device", "left").select(
        "device", "sigma", F.coalesce("recent_n", F.lit(0)).alias("recent_n"), "recent_sigma",
        F.when(F.col("sigma") != 0, F.col("recent_sigma") / F.col("sigma")).alias("ratio"))


GAUSSIAN_SCORE_SQL = _GAUSSIAN_MODEL + asof_sql([FEATURE, REFERENCE]) + f"""
, sc AS (SELECT reading_id, vec.device, ts, {FEATURE} - {REFERENCE} AS deviation,
                ({FEATURE} - {REFERENCE}) / greatest(1e-99, sigma) AS z
         FROM vec JOIN model ON vec.device = model.device)
SELECT reading_id, device, ts, deviation, z, 100 * exp(-z * z / 2) AS likelihood,
       CASE WHEN abs(z) > 1.959963984540054 THEN true END AS is_abnormal
FROM sc
"""


def gaussian_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every synchronised temperature vector against the stored per-device model."""
    model = gaussian_fit(spark, data_dir)
    return A.gaussian_score(valued(spark, data_dir), model, FEATURE, REFERENCE, 95.0)


GAUSSIAN_ADAPTIVE_SQL = READINGS_CTE + asof_sql([FEATURE, REFERENCE]) + f"""
, d AS (SELECT *, {FEATURE} - {REFERENCE} AS deviation FROM vec)
, fit AS (
  SELECT j.reading_id, sqrt(avg(k.deviation * k.deviation)) AS sigma
  FROM d j JOIN d k ON k.device = j.device AND NOT k.flagged
       AND (k.ts < j.ts OR (k.ts = j.ts AND k.reading_id <= j.reading_id)) AND k.ts >= j.ts - INTERVAL 7 DAY
  WHERE NOT j.flagged GROUP BY j.reading_id)
, s AS (
  SELECT d.*, coalesce(last_value(fit.sigma IGNORE NULLS) OVER (PARTITION BY device ORDER BY ts, d.reading_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS sigma_used
  FROM d LEFT JOIN fit ON d.reading_id = fit.reading_id)
, z AS (SELECT *, deviation / greatest(1e-99, sigma_used) AS z FROM s)
SELECT reading_id, device, ts, deviation, sigma_used, z, 100 * exp(-z * z / 2) AS likelihood,
       CASE WHEN abs(z) > 1.959963984540054 THEN true END AS is_abnormal
FROM z
"""


def gaussian_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the previous adaptive sigma, then refit on the trailing seven days."""
    return A.gaussian_adaptive(valued(spark, data_dir), FEATURE, REFERENCE, 7 * DAY_US, 95.0)


# ---------------------------------------------------------------- ridge regression

_RIDGE_TRAIN = READINGS_CTE + UNFLAGGED_CTE + interp_sql(["flow", "pressure", "power"], "u") + """
, st AS (SELECT device, count(*) AS n, avg(flow) AS m1, avg(pressure) AS m2, avg(power) AS my,
                CASE WHEN stddev_pop(flow) > 0 THEN stddev_pop(flow) ELSE 1 END AS s1,
                CASE WHEN stddev_pop(pressure) > 0 THEN stddev_pop(pressure) ELSE 1 END AS s2
         FROM aligned GROUP BY device)
, z AS (SELECT a.device, (flow - m1) / s1 AS z1, (pressure - m2) / s2 AS z2, power, power - my AS yc
        FROM aligned a JOIN st ON a.device = st.device)
, k AS (SELECT device, sum(z1 * z1) AS a, sum(z1 * z2) AS b, sum(z2 * z2) AS d, sum(z1 * yc) AS u, sum(z2 * yc) AS v
        FROM z GROUP BY device)
, fit AS (SELECT st.*, ((d + 1) * u - b * v) / ((a + 1) * (d + 1) - b * b) AS beta_flow,
                 ((a + 1) * v - b * u) / ((a + 1) * (d + 1) - b * b) AS beta_pressure
          FROM st JOIN k ON st.device = k.device)
"""

RIDGE_FIT_SQL = _RIDGE_TRAIN + """
SELECT device, n, my AS intercept, beta_flow, beta_pressure, m1 AS mean_flow, s1 AS std_flow,
       m2 AS mean_pressure, s2 AS std_pressure FROM fit
"""


def ridge_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per-device ridge regression of power on standardised flow and pressure (alpha 1), stored."""
    model = R.ridge_fit(valued(spark, data_dir), RIDGE_FEATURES, RIDGE_TARGET, 1.0)
    return store_model(spark, model, "ridge_fit", model_path)


REGRESSION_METRICS_SQL = _RIDGE_TRAIN + """
, res AS (SELECT z.device, power - (fit.my + beta_flow * z1 + beta_pressure * z2) AS e, yc FROM z JOIN fit ON z.device = fit.device)
SELECT device, count(*) AS n, avg(e * e) AS mse,
       CASE WHEN sum(yc * yc) > 0 THEN 1 - sum(e * e) / sum(yc * yc) END AS r2
FROM res GROUP BY device
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE and R^2 of each device's ridge model."""
    return R.regression_metrics(valued(spark, data_dir), RIDGE_FEATURES, RIDGE_TARGET, 1.0)


FEATURE_RELEVANCE_SQL = _RIDGE_TRAIN + """
SELECT device, 'flow' AS feature,
       CASE WHEN abs(beta_flow) + abs(beta_pressure) > 0 THEN 100 * abs(beta_flow) / (abs(beta_flow) + abs(beta_pressure)) END AS relevance
FROM fit
UNION ALL
SELECT device, 'pressure',
       CASE WHEN abs(beta_flow) + abs(beta_pressure) > 0 THEN 100 * abs(beta_pressure) / (abs(beta_flow) + abs(beta_pressure)) END
FROM fit
"""


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flow and pressure in each device's absolute standardised coefficients."""
    model = R.ridge_fit(valued(spark, data_dir), RIDGE_FEATURES, RIDGE_TARGET, 1.0)
    return R.feature_relevance(model, RIDGE_FEATURES)


RIDGE_TARGET_STATS_SQL = READINGS_CTE + UNFLAGGED_CTE + interp_sql(["flow", "pressure", "power"], "u") + """
SELECT device, count(*) AS n, avg(power) AS target_mean, stddev_pop(power) AS target_std FROM aligned GROUP BY device
"""


def ridge_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of each device's training target."""
    return R.ridge_target_stats(valued(spark, data_dir), RIDGE_FEATURES, RIDGE_TARGET)


RIDGE_PREDICT_SQL = _RIDGE_TRAIN + asof_sql(["flow", "pressure"]) + """
SELECT reading_id, vec.device, ts,
       fit.my + beta_flow * (flow - m1) / s1 + beta_pressure * (pressure - m2) / s2 AS prediction
FROM vec JOIN fit ON vec.device = fit.device
"""


def ridge_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power for every synchronised flow and pressure vector with the stored model."""
    model = ridge_fit(spark, data_dir)
    return R.ridge_predict(valued(spark, data_dir), model, RIDGE_FEATURES)


RIDGE_CV_SQL = _RIDGE_TRAIN + """
, ranked AS (SELECT a.device, (flow - m1) / s1 AS z1, (pressure - m2) / s2 AS z2, power AS y, st.n,
                    row_number() OVER (PARTITION BY a.device ORDER BY ts) - 1 AS r0
             FROM aligned a JOIN st ON a.device = st.device WHERE st.n >= 5)
, rows_f AS (SELECT device, z1, z2, y,
                    CASE WHEN r0 < (n % 5) * (n // 5 + 1) THEN r0 // (n // 5 + 1)
                         ELSE (n % 5) + (r0 - (n % 5) * (n // 5 + 1)) // (n // 5) END AS fold
             FROM ranked)
, folds AS (SELECT DISTINCT device, fold FROM rows_f)
, alphas(alpha) AS (VALUES (0.01::DOUBLE), (0.1::DOUBLE), (1.0::DOUBLE), (10.0::DOUBLE), (100.0::DOUBLE))
, tr AS (SELECT f.device, f.fold, count(*) AS n, avg(r.z1) AS mz1, avg(r.z2) AS mz2, avg(r.y) AS my,
                sum(r.z1 * r.z1) - count(*) * avg(r.z1) * avg(r.z1) AS a,
                sum(r.z1 * r.z2) - count(*) * avg(r.z1) * avg(r.z2) AS b,
                sum(r.z2 * r.z2) - count(*) * avg(r.z2) * avg(r.z2) AS d,
                sum(r.z1 * r.y) - count(*) * avg(r.z1) * avg(r.y) AS u,
                sum(r.z2 * r.y) - count(*) * avg(r.z2) * avg(r.y) AS v
         FROM folds f JOIN rows_f r ON r.device = f.device AND r.fold <> f.fold GROUP BY f.device, f.fold)
, m AS (SELECT tr.*, alpha,
               ((d + alpha) * u - b * v) / ((a + alpha) * (d + alpha) - b * b) AS b1,
               ((a + alpha) * v - b * u) / ((a + alpha) * (d + alpha) - b * b) AS b2
        FROM tr CROSS JOIN alphas)
, sc AS (SELECT m.device, m.fold, m.alpha,
                sum(power(r.y - (m.my - m.b1 * m.mz1 - m.b2 * m.mz2 + m.b1 * r.z1 + m.b2 * r.z2), 2)) AS sse,
                sum(r.y * r.y) - count(*) * avg(r.y) * avg(r.y) AS sst
         FROM m JOIN rows_f r ON r.device = m.device AND r.fold = m.fold GROUP BY m.device, m.fold, m.alpha)
, cv AS (SELECT device, alpha, avg(CASE WHEN sst > 0 THEN 1 - sse / sst END) AS cv_r2 FROM sc GROUP BY device, alpha)
, best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device ORDER BY cv_r2 DESC NULLS LAST, alpha) AS k FROM cv) WHERE k = 1)
SELECT best.device, best.alpha, cv_r2, st.my AS intercept,
       ((k.d + best.alpha) * k.u - k.b * k.v) / ((k.a + best.alpha) * (k.d + best.alpha) - k.b * k.b) AS beta_flow,
       ((k.a + best.alpha) * k.v - k.b * k.u) / ((k.a + best.alpha) * (k.d + best.alpha) - k.b * k.b) AS beta_pressure
FROM best JOIN st ON best.device = st.device JOIN k ON best.device = k.device
"""


def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the ridge penalty per device by time-ordered 5-fold cross-validation, then refit."""
    return R.ridge_cv(valued(spark, data_dir), RIDGE_FEATURES, RIDGE_TARGET,
                      (0.01, 0.1, 1.0, 10.0, 100.0), 5)


DRIVER_DAYS = 30


def power_drivers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Which of a device's other series drive its power use over its last 30 days, and how strongly.

    The table is a stored ridge model with one row per device and feature:
    later jobs predict from it (see the power forecast in ``millrace.streaming``).
    """
    model = series_drivers(valued(spark, data_dir), RIDGE_TARGET, DRIVER_DAYS)
    return store_model(spark, model, "power_drivers", model_path)


RIDGE_ADAPTIVE_SQL = READINGS_CTE + asof_sql(["flow", "pressure", "power"]) + """
, d AS (SELECT *, row_number() OVER (PARTITION BY device ORDER BY ts, reading_id) AS rn FROM vec)
, mom AS (
  SELECT j.device, j.rn, count(*) AS n, avg(k.flow) AS m1, avg(k.pressure) AS m2, avg(k.power) AS my,
         CASE WHEN stddev_pop(k.flow) > 0 THEN stddev_pop(k.flow) ELSE 1 END AS s1,
         CASE WHEN stddev_pop(k.pressure) > 0 THEN stddev_pop(k.pressure) ELSE 1 END AS s2,
         covar_pop(k.flow, k.flow) * count(*) AS c11, covar_pop(k.flow, k.pressure) * count(*) AS c12,
         covar_pop(k.pressure, k.pressure) * count(*) AS c22, covar_pop(k.flow, k.power) * count(*) AS c1y,
         covar_pop(k.pressure, k.power) * count(*) AS c2y
  FROM d j JOIN d k ON k.device = j.device AND NOT k.flagged AND k.rn <= j.rn AND k.ts >= j.ts - INTERVAL 7 DAY
  WHERE NOT j.flagged GROUP BY j.device, j.rn)
, mdl AS (SELECT device, rn, my, m1, s1, m2, s2, c11 / (s1 * s1) AS a, c12 / (s1 * s2) AS b, c22 / (s2 * s2) AS dd,
                 c1y / s1 AS u, c2y / s2 AS v FROM mom)
, beta AS (SELECT *, ((dd + 1) * u - b * v) / ((a + 1) * (dd + 1) - b * b) AS b1,
                     ((a + 1) * v - b * u) / ((a + 1) * (dd + 1) - b * b) AS b2 FROM mdl)
, used AS (SELECT d.*, max(CASE WHEN NOT flagged THEN rn END) OVER (PARTITION BY device ORDER BY rn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mrn FROM d)
SELECT used.reading_id, used.device, used.ts, used.power,
       beta.my + beta.b1 * (used.flow - beta.m1) / beta.s1 + beta.b2 * (used.pressure - beta.m2) / beta.s2 AS prediction
FROM used LEFT JOIN beta ON used.device = beta.device AND used.mrn = beta.rn
"""


def ridge_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power with the previous per-device model, then refit on the trailing seven days."""
    return R.ridge_adaptive(valued(spark, data_dir), RIDGE_FEATURES, RIDGE_TARGET, 1.0, 7 * DAY_US)


# ---------------------------------------------------------------- backfill

REPLAY_START, REPLAY_END = "2025-02-10T00:00:00Z", "2025-02-12T23:59:59Z"

ADAPTIVE_BACKFILL_SQL = f"""
SELECT reading_id, device, ts, 'gaussian' AS model, likelihood AS value, is_abnormal FROM ({GAUSSIAN_ADAPTIVE_SQL})
WHERE ts BETWEEN '{REPLAY_START}'::TIMESTAMPTZ AND '{REPLAY_END}'::TIMESTAMPTZ
UNION ALL
SELECT reading_id, device, ts, 'ridge', prediction, NULL FROM ({RIDGE_ADAPTIVE_SQL})
WHERE ts BETWEEN '{REPLAY_START}'::TIMESTAMPTZ AND '{REPLAY_END}'::TIMESTAMPTZ
"""


def backfill_adaptive(readings: DataFrame, published: str, start: str, end: str) -> DataFrame:
    """Replace both adaptive models' published results from ``start`` to ``end`` (included) and return that range.

    ``published`` is a Parquet table by day; rows outside the range stay as they are.
    """
    low, high = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    inside = F.col("ts").between(low, high)
    week = 7 * DAY_US
    spread = A.gaussian_adaptive(replayed(readings, [FEATURE, REFERENCE], low, high, week), FEATURE, REFERENCE, week, 95.0).where(inside)
    power = R.ridge_adaptive(replayed(readings, [*RIDGE_FEATURES, RIDGE_TARGET], low, high, week), RIDGE_FEATURES, RIDGE_TARGET, 1.0, week).where(inside)
    rows = spread.select("reading_id", "device", "ts", F.lit("gaussian").alias("model"), F.col("likelihood").alias("value"), "is_abnormal").unionByName(
        power.select("reading_id", "device", "ts", F.lit("ridge").alias("model"), F.col("prediction").alias("value"),
                     F.lit(None).cast("boolean").alias("is_abnormal")))
    S.replace_range(rows, published, low, high)
    return readings.sparkSession.read.parquet(published).where(inside).select(rows.columns)


def adaptive_backfill(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Both adaptive models' results for three days in February, after late and corrected readings have come in."""
    published = published or f"{work_dir(spark, 'adaptive_backfill')}/results"
    return backfill_adaptive(valued(spark, data_dir), published, REPLAY_START, REPLAY_END)
