"""Ridge models with any number of features against fits repeated without each row."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from millrace.operators.drivers import ALPHAS, series_drivers
from millrace.plans import models

SCHEMA = "reading_id long, device string, series string, ts timestamp, value double, is_abnormal boolean, arrived timestamp"


def fit(x, y, alpha):
    """Coefficients with an intercept of their own, which isn't penalised."""
    a = np.column_stack([x, np.ones(len(x))])
    return np.linalg.solve(a.T @ a + np.diag([alpha] * x.shape[1] + [0]), a.T @ y)


def expected(rows, days):
    out = {}
    readings = {r[0]: r for r in rows if r[4] is not None and r[4] == r[4]}.values()
    for device in {r[1] for r in readings}:
        own = [r for r in readings if r[1] == device]
        newest = max(r[3] for r in own)
        own = [r for r in own if r[3] >= newest - dt.timedelta(days=days) and not r[5]]
        names = sorted({r[2] for r in own})
        if "power" not in names or len(names) < 2:
            continue
        at = sorted({r[3] for r in own})
        seconds = lambda t: (t - at[0]).total_seconds()
        columns = []
        for name in names:
            times = sorted({r[3] for r in own if r[2] == name})
            values = [np.mean([r[4] for r in own if r[2] == name and r[3] == t]) for t in times]
            columns.append(np.interp([seconds(t) for t in at], [seconds(t) for t in times], values, left=np.nan, right=np.nan))
        table = np.column_stack(columns)
        table = table[~np.isnan(table).any(1)]
        if len(table) < 3:
            continue
        y, x = table[:, names.index("power")], np.delete(table, names.index("power"), 1)
        names.remove("power")
        mean, std = x.mean(0), x.std(0)
        std = np.where(std < 1e-12, 0, std)
        z, errors = (x - mean) / np.where(std == 0, 1, std), []
        for alpha in ALPHAS:
            wrong = 0
            for i in range(len(z)):
                beta = fit(np.delete(z, i, 0), np.delete(y, i), alpha)
                wrong += (y[i] - z[i] @ beta[:-1] - beta[-1]) ** 2
            errors.append((round(wrong / len(z), 12), alpha))
        alpha = min(errors)[1]
        beta = fit(z, y, alpha)
        off = ((y - z @ beta[:-1] - beta[-1]) ** 2).sum()
        r2 = 1 - off / ((y - y.mean()) ** 2).sum() if y.std() > 1e-12 else None
        total = np.abs(beta[:-1]).sum()
        for i, name in enumerate(names):
            share = 100 * abs(beta[i]) / total if total > 1e-12 else None
            out[device, name] = (len(z), alpha, r2, beta[-1], beta[i], mean[i], std[i], share)
    return out


def check(got, wanted):
    got = {(r["device"], r["feature"]): tuple(r)[2:] for r in got}
    assert got.keys() == wanted.keys() and got
    for key, row in wanted.items():
        assert [v is None for v in got[key]] == [v is None for v in row], (key, got[key], row)
        number = lambda values: [0 if v is None else v for v in values]
        assert number(got[key]) == pytest.approx(number(row), rel=1e-6, abs=1e-9), key


def test_equals_repeated_fits(spark):
    rng = random.Random(4)
    start, rows = dt.datetime(2025, 2, 1), []
    plants = {"one": ["flow"], "three": ["flow", "heat", "load"], "five": ["a", "b", "c", "d", "e"], "flat": ["flow", "still"],
              "alone": [], "steady": ["flow"], "short": ["flow"]}
    for device, others in plants.items():
        for i in range(2 if device == "short" else 40):
            ts = start + dt.timedelta(hours=30 * i)
            values = {s: 3.5 if s == "still" else rng.gauss(10, 3) for s in others}
            power = 7.25 if device == "steady" else sum(k * v for k, v in enumerate(values.values(), 1)) + rng.gauss(0, 4)
            for series, value in {**values, "power": power}.items():
                late = dt.timedelta(seconds=rng.choice([0, 0, 900]))
                rows.append((len(rows), device, series, ts + late, rng.choice([value] * 9 + [None, float("nan")]), rng.choice([None, False, False, True]), ts))
    rows += rows[:30]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = series_drivers(frame.where("value is not null and not isnan(value)"), "power", 30).collect()
    check(got, expected(rows, 30))


def test_chosen_features_only(spark):
    rng, start = random.Random(5), dt.datetime(2025, 2, 1)
    rows = [(i * 4 + k, "d", s, start + dt.timedelta(hours=i), rng.gauss(5, 1), None, start) for i in range(20) for k, s in enumerate(["power", "a", "b", "c"])]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = series_drivers(frame, "power", features=["a", "c", "unknown"], alphas=[1.0]).collect()
    assert {r["feature"] for r in got} == {"a", "c"} and {r["alpha"] for r in got} == {1.0}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_power_drivers_of_the_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/sensor_readings.parquet").select(
        "reading_id", "device", "series", "ts", "value", "is_abnormal", "arrived").collect()]
    got = models.power_drivers(spark, path).collect()
    few = sorted({r["device"] for r in got}, key=lambda d: sum(r[1] == d for r in rows))[:25]
    check([r for r in got if r["device"] in few], expected([r for r in rows if r[1] in few], 30))
