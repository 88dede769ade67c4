"""Ridge regression of one series on any number of others, chosen by leave-one-out errors.

Entities may have different series.  Their readings are put on one time axis
in long form (a row per time and series), so the number of series needs no
limit and a wide catalogue costs nothing.  Tasks add up means and products of
their rows for each entity, and a few such parts per entity give its model.

Each row's error under a model fitted without it follows from its leverage in
the full fit, so nothing is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.series import drop_anomalies, once_per_reading, recent_window
from millrace.operators.windows import DAY_US, carry, with_time_bucket
from millrace.session import materialize

ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)
#: Entities whose sums a task holds before it passes them on.
HELD = 5_000

MODEL_SCHEMA = ("entity string, features array<string>, n long, target_mean double, mean array<double>, std array<double>, "
                "sst double, axes array<array<double>>, spread array<double>, pull array<double>")


def align_every(readings: DataFrame, entity: str = "device", bucket_us: int = DAY_US) -> DataFrame:
    """All series of an entity on the union of their times: entity, ts and ``values`` (series, value), sorted by series.

    Values of one series and time are averaged; missing ones are interpolated
    linearly between neighbours.  Times at which a series would have to be
    extrapolated are left out.  ``readings`` have values; copies count once.
    """
    points = once_per_reading(readings).groupBy(entity, "series", "ts").agg(F.avg("value").alias("v"))
    points = materialize(points)
    series = points.groupBy(entity).agg(F.sort_array(F.collect_set("series")).alias("all"))
    times = points.groupBy(entity, "ts").agg(F.map_from_entries(F.collect_list(F.struct("series", "v"))).alias("known"))
    every = times.join(series, entity).select(entity, "ts", "known", F.size("all").alias("width"), F.explode("all").alias("series"))
    x = with_time_bucket(every.select(entity, "series", "ts", "width", F.try_element_at("known", "series").alias("v")), bucket_us)
    x = x.withColumn("t", F.unix_micros("ts"))
    known = F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    within = Window.partitionBy(entity, "series", "_bucket")
    # Both frames only grow, so Spark passes over each bucket once in either direction.
    x = x.select("*", F.last(known, ignorenulls=True).over(within.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)).alias("back"),
                 F.last(known, ignorenulls=True).over(within.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)).alias("on"))
    x = carry(x, [entity, "series"], "_bucket", ["t"], forward=["back"], backward=["on"])
    share = (F.col("t") - F.col("back.t")) / (F.col("on.t") - F.col("back.t"))
    value = F.coalesce("v", F.col("back.v") + (F.col("on.v") - F.col("back.v")) * share)
    gathered = x.where("back is not null and on is not null").groupBy(entity, "ts", "width").agg(
        F.sort_array(F.collect_list(F.struct("series", value.alias("value")))).alias("values"))
    return gathered.where(F.size("values") == F.col("width")).select(entity, "ts", "values")


def _merge(a: tuple, b: tuple) -> tuple:
    """Count, mean and centred products of two groups of rows together."""
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple] = {}

    def packed():
        rows = [(e, int(n), mean.tolist(), products.ravel().tolist()) for e, (n, mean, products) in held.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.string(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())))], ["entity", "n", "mean", "products"])

    for batch in batches:
        groups: dict[str, list] = {}
        for entity, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            groups.setdefault(entity, []).append(row)
        for entity, rows in groups.items():
            x = np.array(rows)
            # Taken from the first row, constant series have a spread of exactly 0.
            mean = x[0] + (x - x[0]).mean(0)
            part = len(x), mean, (x - mean).T @ (x - mean)
            held[entity] = _merge(held[entity], part) if entity in held else part
        if len(held) > HELD:
            yield packed()
            held.clear()
    if held:
        yield packed()


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Principal axes of each entity's standardised features, in which every penalty's fit is a simple sum."""
    for batch in batches:
        out = []
        for entity, features, parts in zip(*(batch.column(c).to_pylist() for c in range(3))):
            total = None
            for p in parts:
                mean = np.array(p["mean"])
                part = p["n"], mean, np.array(p["products"]).reshape(len(mean), len(mean))
                total = part if total is None else _merge(total, part)
            n, mean, products = total
            std = np.sqrt(np.maximum(np.diag(products)[:-1], 0) / n)
            unit = np.where(std == 0, 1, std)
            spread, axes = np.linalg.eigh(products[:-1, :-1] / np.outer(unit, unit))
            out.append((entity, features, n, mean[-1], mean[:-1].tolist(), std.tolist(), products[-1, -1], axes.T.tolist(),
                        np.maximum(spread, 0).tolist(), (axes.T @ (products[:-1, -1] / unit)).tolist()))
        if out:
            doubles = pa.list_(pa.float64())
            kinds = (pa.string(), pa.list_(pa.string()), pa.int64(), pa.float64(), doubles, doubles, pa.float64(), pa.list_(doubles), doubles, doubles)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                             [f.split()[0] for f in MODEL_SCHEMA.split(", ")])


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _product(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x * y)


def unit(std: Column) -> Column:
    """What a feature of this spread is divided by: a constant one by 1."""
    return F.when(std > 0, std).otherwise(F.lit(1.0))


def predicted(model: Column, values: Column) -> Column:
    """Prediction from (feature, beta, mean, std) structs and a map of the features' values, without the intercept."""
    return _sum(F.transform(model, lambda m: m["beta"] * (F.try_element_at(values, m["feature"]) - m["mean"]) / unit(m["std"])))


def fit_drivers(vectors: DataFrame, target: str, alphas: Sequence[float] = ALPHAS, entity: str = "device",
                least_rows: int = 3) -> DataFrame:
    """One row per entity and feature of its ridge model of ``target`` on all other series of ``align_every``.

    Features are standardised over the entity's rows (population std; where it is 0,
    1 takes its place) and the intercept isn't penalised.  Of several ``alphas`` the one with
    the least mean squared leave-one-out error is taken, ties to the smaller.
    Columns: feature, n, alpha, r2 (null for a constant target), intercept,
    beta, mean, std and share, the percentage of the absolute coefficients
    (null if all are 0).  Entities without the target, without other series or with
    fewer than ``least_rows`` rows have no model.
    """
    others = F.filter("values", lambda v: v["series"] != target)
    goal = F.element_at(F.filter("values", lambda v: v["series"] == target), 1)
    rows = materialize(vectors.where(F.exists("values", lambda v: v["series"] == target) & (F.size("values") > 1)).select(
        F.col(entity).alias("entity"), F.transform(others, lambda v: v["series"]).alias("features"),
        F.transform(others, lambda v: v["value"]).alias("x"), goal["value"].alias("y")))
    parts = rows.select("entity", F.concat("x", F.array("y"))).mapInArrow(
        _moments, "entity string, n long, mean array<double>, products array<double>")
    names = rows.groupBy("entity").agg(F.any_value("features").alias("features"))
    gathered = parts.groupBy("entity").agg(F.collect_list(F.struct("n", "mean", "products")).alias("parts"))
    models = materialize(gathered.join(names, "entity").select("entity", "features", "parts").mapInArrow(_solve, MODEL_SCHEMA)
                         .where(F.col("n") >= least_rows))

    z = F.zip_with(F.zip_with("x", "mean", lambda x, m: x - m), "std", lambda x, s: x / unit(s))
    turned = rows.select("entity", "x", "y").join(models, "entity").select(
        "entity", "n", "spread", "pull", (F.col("y") - F.col("target_mean")).alias("off"), z.alias("z"), "axes").select(
        "*", F.transform("axes", lambda axis: _sum(_product(axis, F.col("z")))).alias("w"))

    def left_out(alpha: float) -> Column:
        fitted = F.zip_with(_product(F.col("w"), F.col("pull")), "spread", lambda v, s: v / (s + alpha))
        leverage = F.zip_with(_product(F.col("w"), F.col("w")), "spread", lambda v, s: v / (s + alpha))
        return (F.col("off") - _sum(fitted)) / (1 - 1 / F.col("n") - _sum(leverage))

    errors = turned.groupBy("entity").agg(*[F.avg(F.pow(left_out(float(a)), 2)).alias(f"e{i}") for i, a in enumerate(alphas)])
    ranked = F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("error"), F.lit(float(a)).alias("alpha")) for i, a in enumerate(alphas)]))
    best = models.join(errors.select("entity", ranked["alpha"].alias("alpha")), "entity")
    shrunk = F.zip_with("pull", "spread", lambda c, s: c / (s + F.col("alpha")))
    beta = F.transform(F.sequence(F.lit(0), F.size("features") - 1), lambda i: _sum(F.zip_with(
        "axes", "shrunk", lambda axis, c: F.get(axis, i) * c)))
    # Explained squares: 2 b'c - b'Sb along the axes.
    gain = 2 * _sum(_product(F.col("shrunk"), F.col("pull"))) - _sum(_product(_product(F.col("shrunk"), F.col("shrunk")), F.col("spread")))
    fitted = best.withColumn("shrunk", shrunk).withColumn("beta", beta).withColumn("total", _sum(F.transform("beta", F.abs)))
    return fitted.select(
        F.col("entity").alias(entity), "n", "alpha", F.when(F.col("sst") > 0, gain / F.col("sst")).alias("r2"),
        F.col("target_mean").alias("intercept"), "total", F.inline(F.arrays_zip(F.col("features").alias("feature"), "beta", "mean", "std"))).select(
        entity, "feature", "n", "alpha", "r2", "intercept", "beta", "mean", "std",
        F.when(F.col("total") > 0, 100 * F.abs("beta") / F.col("total")).alias("share"))


def series_drivers(readings: DataFrame, target: str, days: float | None = None, features: Sequence[str] | None = None,
                   alphas: Sequence[float] = ALPHAS, entity: str = "device") -> DataFrame:
    """Fit ``target`` on an entity's other series (or those of ``features`` that it has), from readings with values.

    With ``days``, only readings from that long before the entity's newest one
    on are used.  Flagged readings are dropped after that.
    """
    if features is not None:
        readings = readings.where(F.col("series").isin([target, *features]))
    if days is not None:
        readings = recent_window(readings, days, (entity,))
    return fit_drivers(align_every(drop_anomalies(readings), entity), target, alphas, entity)
