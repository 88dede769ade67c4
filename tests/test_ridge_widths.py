"""Ridge models of one, three and four features against plain NumPy fits, on made-up readings."""

from __future__ import annotations

import datetime as dt
from collections import deque

import numpy as np
import pytest

from millrace.operators import regression as R
from millrace.streaming.ordered import RidgeAdaptive

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
NAMES = ["a", "b", "c", "d"]
DAY = 86_400_000_000


def table(n=120, hours=7):
    """Feature rows and a noisy target; ``c`` never varies."""
    rng = np.random.default_rng(5)
    x = rng.normal([10, 200, 3, -1], [2, 30, 0, 0.1], (n, 4))
    y = 5 + x @ [1.5, -0.2, 4, 30] + rng.normal(0, 1, n)
    return x, y, [T0 + dt.timedelta(hours=hours * i) for i in range(n)]


def as_readings(spark, x, y, times, width):
    """The target reports last at each time, so one vector is complete there."""
    rows = [(i * 10 + j, "dev", name, t, float(v), None, t)
            for i, t in enumerate(times) for j, (name, v) in enumerate([*zip(NAMES[:width], x[i]), ("y", y[i])])]
    return spark.createDataFrame(rows, "reading_id bigint, device string, series string, ts timestamp, value double, "
                                       "is_abnormal boolean, arrived timestamp")


def plain(x, y, alpha):
    """Means, divisors and coefficients."""
    std = np.where(x.std(0) > 1e-12, x.std(0), 1)
    z = (x - x.mean(0)) / std
    return x.mean(0), std, np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))


@pytest.mark.parametrize("width", [1, 3, 4])
def test_fit_and_error(spark, width):
    x, y, times = table()
    x, names = x[:, :width], NAMES[:width]
    readings = as_readings(spark, x, y, times, width)
    for days, first in ((None, 0), (7, 95)):
        mean, std, beta = plain(x[first:], y[first:], 2.0)
        fit = R.ridge_fit(readings, names, "y", 2.0, days=days).first()
        assert fit.n == len(y) - first and fit.intercept == pytest.approx(y[first:].mean())
        assert [fit[f"beta_{f}"] for f in names] == pytest.approx(beta.tolist(), abs=1e-9)
        error = ((y[first:] - y[first:].mean() - (x[first:] - mean) / std @ beta) ** 2).mean()
        metrics = R.regression_metrics(readings, names, "y", 2.0, days=days).first()
        assert metrics.mse == pytest.approx(error) and metrics.r2 == pytest.approx(1 - error / y[first:].var())


@pytest.mark.parametrize("width", [1, 3])
def test_cross_validation(spark, width):
    x, y, times = table(103)
    x, alphas = x[:, :width], (0.01, 1.0, 100.0)
    z = (x - x.mean(0)) / np.where(x.std(0) > 1e-12, x.std(0), 1)
    scores = []
    for alpha in alphas:
        r2 = []
        for fold in np.array_split(np.arange(len(y)), 5):
            rest = np.setdiff1d(np.arange(len(y)), fold)
            mean, off = z[rest].mean(0), y[rest].mean()
            zc = z[rest] - mean
            beta = np.linalg.solve(zc.T @ zc + alpha * np.eye(width), zc.T @ (y[rest] - off))
            r2.append(1 - ((y[fold] - off - (z[fold] - mean) @ beta) ** 2).sum() / ((y[fold] - y[fold].mean()) ** 2).sum())
        scores.append(np.mean(r2))
    best = R.ridge_cv(as_readings(spark, x, y, times, width), NAMES[:width], "y", alphas).first()
    assert best.alpha == alphas[int(np.argmax(scores))] and best.cv_r2 == pytest.approx(max(scores))
    assert [best[f"beta_{f}"] for f in NAMES[:width]] == pytest.approx(plain(x, y, best.alpha)[2].tolist(), abs=1e-9)


@pytest.mark.parametrize("width", [1, 3])
def test_adaptive_in_batch_and_stream(spark, width):
    x, y, times = table()
    # Exact sums need values that don't depend on the order of adding.
    x, names, week = np.round(x[:, :width], 3), NAMES[:width], 7 * DAY
    readings = as_readings(spark, x, y, times, width)
    batch = {r.reading_id: r.prediction for r in R.ridge_adaptive(readings, names, "y", 1.0, week).collect()}

    model = RidgeAdaptive(names, "y", 1.0, week)
    memo = model.start(("dev",)) | {"hist": deque()}
    rows = [{"reading_id": r.reading_id, "series": r.series, "value": r.value, "is_abnormal": None,
             "ts_us": int(r.ts.timestamp() * 1_000_000)} for r in readings.orderBy("ts", "reading_id").collect()]
    live = {row[0]: row[-1] for row in model.step(("dev",), memo, rows)}
    assert live.keys() == batch.keys() and live[width] is None and batch[width] is None
    for i in range(1, len(y)):
        # At the last reading of time i, the model in use has seen all readings before it.
        if width == 1 and i > 2:
            seen_x, seen_y = [], []
            for t in range(i + 1):
                if (times[i] - times[t]).total_seconds() <= 7 * 86_400:
                    seen_x += [x[t, 0]] * (2 if 0 < t < i else 1)
                    seen_y += [y[t - 1], y[t]] if 0 < t < i else [y[t - 1] if t else y[0]]
            mean, std, beta = plain(np.array(seen_x)[:, None], np.array(seen_y), 1.0)
            assert batch[i * 10 + 1] == pytest.approx(np.mean(seen_y) + ((x[i] - mean) / std * beta).sum(), rel=1e-6)
        for j in range(width + 1):
            assert live[i * 10 + j] == pytest.approx(batch[i * 10 + j], rel=1e-6)


def test_no_single_solution_gives_no_coefficients(spark):
    x, y, times = table(20)
    fit = R.ridge_fit(as_readings(spark, x, y, times, 3), NAMES[:3], "y", 0.0).first()
    assert fit.beta_c is None and fit.n == 20
