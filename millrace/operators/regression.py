"""Ridge regression of a target series on standardised feature series.

Fits are expressed through per-entity moments (counts, means, centred cross
products), so one aggregate gives every model and the normal equations are
solved by elimination in column arithmetic: no rows are collected and no
Python runs per row.  Features are named by the caller and the same for all
entities; ``millrace.operators.drivers`` takes whatever series each entity has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.series import ORDER, align_asof, align_interpolate, drop_anomalies, recent_window
from millrace.operators.windows import (
    DAY_US, carry_forward, numbered, trailing_moments,
)
from millrace.session import materialize


def training_rows(readings: DataFrame, features: Sequence[str], target: str,
                  entity: Sequence[str] = ("device",), days: float | None = None) -> DataFrame:
    """Unflagged readings aligned on the union of timestamps by linear interpolation.

    With ``days``, only readings from that long before the entity's newest one
    of these series on are used.
    """
    if days is not None:
        readings = recent_window(readings.where(F.col("series").isin([*features, target])), days, entity)
    return align_interpolate(drop_anomalies(readings), [*features, target], entity=entity)


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(1, k + 1) for j in range(i, k + 1)]


def _solve(df: DataFrame, products: Mapping[tuple[int, int], Column], pull: Sequence[Column], alpha) -> DataFrame:
    """Add ``beta1``, ``beta2`` ... that solve ``(products + alpha I) beta = pull``; null where that has no single solution.

    ``products`` holds the upper triangle, counted from 1.  Each step is a
    projection of its own, so expressions don't grow with the number of features.
    """
    k, penalty = len(pull), alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    g, u = lambda i, j: F.col(f"_g{i}_{j}"), lambda i: F.col(f"_u{i}")
    df = df.select("*", *[(c + penalty if i == j else c).alias(f"_g{i}_{j}") for (i, j), c in products.items()],
                   *[c.alias(f"_u{i}") for i, c in enumerate(pull, 1)])
    pivot = lambda p: F.nullif(g(p, p), F.lit(0.0))
    for p in range(1, k):
        below = [(i, j) for i, j in _pairs(k) if i > p]
        df = df.withColumns({f"_g{i}_{j}": g(i, j) - g(p, i) * g(p, j) / pivot(p) for i, j in below}
                            | {f"_u{i}": u(i) - g(p, i) * u(p) / pivot(p) for i in range(p + 1, k + 1)})
    for p in range(k, 0, -1):
        known = sum((g(p, j) * F.col(f"beta{j}") for j in range(p + 1, k + 1)), F.lit(0.0))
        df = df.withColumn(f"beta{p}", (u(p) - known) / pivot(p))
    return df.drop(*[f"_g{i}_{j}" for i, j in products], *[f"_u{i}" for i in range(1, k + 1)])


def _safe_std(c: Column) -> Column:
    return F.when(c > 0, c).otherwise(F.lit(1.0))


def ridge_moments(train: DataFrame, features: Sequence[str], target: str,
                  entity: Sequence[str] = ("device",)) -> DataFrame:
    """Per entity: n, means, population stds and centred sums of squares/products, with features counted from 1."""
    n, f = F.count(F.lit(1)), dict(enumerate(features, 1))
    names = {**{str(i): c for i, c in f.items()}, "y": target}
    return train.groupBy(*entity).agg(
        n.alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in names.items()], *[F.stddev_pop(c).alias(f"sd{i}") for i, c in names.items()],
        *[((F.var_pop(f[i]) if i == j else F.covar_pop(f[i], f[j])) * n).alias(f"c{i}{j}") for i, j in _pairs(len(f))],
        *[(F.covar_pop(c, target) * n).alias(f"c{i}y") for i, c in f.items()],
        (F.var_pop(target) * n).alias("cyy"))


def _fit_from_moments(m: DataFrame, alpha, k: int = 2) -> DataFrame:
    """Add each feature's divisor ``s1`` ..., standardised products ``p11`` ..., pull ``u1`` ... and ``beta1`` ..."""
    m = m.withColumns({f"s{i}": _safe_std(F.col(f"sd{i}")) for i in range(1, k + 1)})
    m = m.withColumns({f"p{i}{j}": F.col(f"c{i}{j}") / (F.col(f"s{i}") * F.col(f"s{j}")) for i, j in _pairs(k)}
                      | {f"u{i}": F.col(f"c{i}y") / F.col(f"s{i}") for i in range(1, k + 1)})
    return _solve(m, {(i, j): F.col(f"p{i}{j}") for i, j in _pairs(k)}, [F.col(f"u{i}") for i in range(1, k + 1)], alpha)


def ridge_fit(readings: DataFrame, features: Sequence[str] = ("flow", "pressure"), target: str = "power",
              alpha: float = 1.0, entity: Sequence[str] = ("device",), days: float | None = None) -> DataFrame:
    """Per-entity ridge model on standardised features (population std; 0 uses 1).

    ``beta = (Zc'Zc + alpha I)^-1 Zc'yc`` and ``intercept = mean(y)`` because
    standardised features have mean 0 on the training rows.  ``days`` limits
    training to the newest readings.
    """
    train = training_rows(readings, features, target, entity, days)
    m = _fit_from_moments(ridge_moments(train, features, target, entity), alpha, len(features))
    numbered_features = list(enumerate(features, 1))
    return m.select(*entity, "n", F.col("my").alias("intercept"),
                    *[F.col(f"beta{i}").alias(f"beta_{f}") for i, f in numbered_features],
                    *[c for i, f in numbered_features for c in (F.col(f"m{i}").alias(f"mean_{f}"), F.col(f"s{i}").alias(f"std_{f}"))])


def regression_metrics(readings: DataFrame, features: Sequence[str] = ("flow", "pressure"),
                       target: str = "power", alpha: float = 1.0,
                       entity: Sequence[str] = ("device",), days: float | None = None) -> DataFrame:
    """Training MSE and R^2 of each entity's ridge model, from the same moments."""
    train = training_rows(readings, features, target, entity, days)
    m = _fit_from_moments(ridge_moments(train, features, target, entity), alpha, len(features))
    beta = {i: F.col(f"beta{i}") for i in range(1, len(features) + 1)}
    sse = F.col("cyy") - 2 * sum(b * F.col(f"u{i}") for i, b in beta.items()) + sum(
        (1 if i == j else 2) * beta[i] * beta[j] * F.col(f"p{i}{j}") for i, j in _pairs(len(beta)))
    # Rounding may leave a tiny negative rest; a model without coefficients has no error.
    sse = F.when(sse.isNotNull(), F.greatest(sse, F.lit(0.0)))
    return m.select(*entity, "n", (sse / F.col("n")).alias("mse"),
                    F.when(F.col("cyy") > 0, F.lit(1.0) - sse / F.col("cyy")).alias("r2"))


def feature_relevance(model: DataFrame, features: Sequence[str] = ("flow", "pressure"),
                      entity: Sequence[str] = ("device",)) -> DataFrame:
    """Share of each feature in the absolute standardised coefficients, in percent."""
    betas = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"beta_{f}").alias("beta")) for f in features])
    total = sum(F.abs(F.col(f"beta_{f}")) for f in features)
    return (model.select(*entity, total.alias("_total"), F.inline(betas))
            .select(*entity, "feature",
                    F.when(F.col("_total") > 0, F.lit(100.0) * F.abs("beta") / F.col("_total")).alias("relevance")))


def ridge_target_stats(readings: DataFrame, features: Sequence[str] = ("flow", "pressure"),
                       target: str = "power", entity: Sequence[str] = ("device",)) -> DataFrame:
    """Mean and population std of the training target per entity."""
    train = training_rows(readings, features, target, entity)
    return train.groupBy(*entity).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("target_mean"),
                                      F.stddev_pop(target).alias("target_std"))


def ridge_predict(readings: DataFrame, model: DataFrame, features: Sequence[str] = ("flow", "pressure"),
                  entity: Sequence[str] = ("device",)) -> DataFrame:
    """Prediction for every as-of feature vector of an entity with a model; never flagged."""
    vectors = align_asof(readings, list(features), entity=entity)
    pred = F.col("intercept")
    for f in features:
        pred = pred + F.col(f"beta_{f}") * (F.col(f) - F.col(f"mean_{f}")) / F.col(f"std_{f}")
    return vectors.join(model, list(entity)).select("reading_id", *entity, "ts", pred.alias("prediction"))


def ridge_cv(readings: DataFrame, features: Sequence[str] = ("flow", "pressure"), target: str = "power",
             alphas: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0), folds: int = 5,
             entity: Sequence[str] = ("device",)) -> DataFrame:
    """Choose alpha by time-ordered k-fold cross-validation, then refit on all rows.

    Features are standardised once on all training rows.  Rows are cut in ts
    order into ``folds`` contiguous folds (earlier folds one row larger when
    sizes differ).  Each fold's moments give the training moments as totals
    minus the fold, so every (alpha, fold) model and its R^2 on the fold is
    column arithmetic over a small per-(entity, fold) table.  Highest mean R^2
    wins; ties go to the smaller alpha.  Entities with fewer rows than folds
    give no row.
    """
    k, f = len(features), dict(enumerate(features, 1))
    # Read by the statistics, the fold numbering and the final refit: computed once.
    train = materialize(training_rows(readings, features, target, entity))
    stats = train.groupBy(*entity).agg(F.count(F.lit(1)).alias("_n_all"), *[F.avg(c).alias(f"_m{i}") for i, c in f.items()],
                                       *[F.stddev_pop(c).alias(f"_s{i}") for i, c in f.items()])
    ranked = numbered(train, list(entity), ["ts"], DAY_US, name="_rank").join(stats, list(entity))
    q = F.floor(F.col("_n_all") / folds)
    rem = F.col("_n_all") % folds
    r0 = F.col("_rank") - 1
    big = rem * (q + 1)
    fold = F.when(r0 < big, F.floor(r0 / (q + 1))).otherwise(rem + F.floor((r0 - big) / q))
    z = [((F.col(c) - F.col(f"_m{i}")) / _safe_std(F.col(f"_s{i}"))).alias(f"z{i}") for i, c in f.items()]
    rows = (ranked.where(F.col("_n_all") >= folds)
            .select(*entity, fold.cast("int").alias("fold"), *z, F.col(target).alias("zy")))
    names = [*map(str, f), "y"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = {"n": F.count(F.lit(1)).cast("double"), **{f"s{a}": F.sum(f"z{a}") for a in names},
            **{f"s{a}_{b}": F.sum(F.col(f"z{a}") * F.col(f"z{b}")) for a, b in pairs}}
    per_fold = rows.groupBy(*entity, "fold").agg(*[v.alias(name) for name, v in sums.items()])
    tot = Window.partitionBy(*entity)
    per_fold = per_fold.select("*", *[(F.sum(name).over(tot) - F.col(name)).alias(f"t_{name}") for name in sums])
    g = per_fold.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))

    tn = F.col("t_n")
    centred = lambda a, b: F.col(f"t_s{a}_{b}") - F.col(f"t_s{a}") * F.col(f"t_s{b}") / tn
    g = _solve(g, {(i, j): centred(i, j) for i, j in _pairs(k)}, [centred(i, "y") for i in f], F.col("alpha"))
    g = g.withColumn("beta0", (F.col("t_sy") - sum(F.col(f"beta{i}") * F.col(f"t_s{i}") for i in f)) / tn)
    b0, beta = F.col("beta0"), {i: F.col(f"beta{i}") for i in f}
    sse = (F.col("sy_y") + F.col("n") * b0 * b0 - 2 * b0 * F.col("sy")
           + sum(2 * b * (b0 * F.col(f"s{i}") - F.col(f"s{i}_y")) for i, b in beta.items())
           + sum((1 if i == j else 2) * beta[i] * beta[j] * F.col(f"s{i}_{j}") for i, j in _pairs(k)))
    sst = F.col("sy_y") - F.col("sy") * F.col("sy") / F.col("n")
    g = g.withColumn("r2", F.when(sst > 0, F.lit(1.0) - sse / sst))
    scores = g.groupBy(*entity, "alpha").agg(F.avg("r2").alias("cv_r2"))
    best_w = Window.partitionBy(*entity).orderBy(F.col("cv_r2").desc_nulls_last(), F.col("alpha").asc())
    best = (scores.withColumn("_k", F.row_number().over(best_w)).where(F.col("_k") == 1).drop("_k"))
    m = ridge_moments(train, features, target, entity).join(best, list(entity))
    return _fit_from_moments(m, F.col("alpha"), k).select(
        *entity, "alpha", "cv_r2", F.col("my").alias("intercept"), *[F.col(f"beta{i}").alias(f"beta_{c}") for i, c in f.items()])


def ridge_adaptive(readings: DataFrame, features: Sequence[str] = ("flow", "pressure"), target: str = "power",
                   alpha: float = 1.0, window_us: int = 7 * DAY_US,
                   entity: Sequence[str] = ("device",)) -> DataFrame:
    """Predict with the previous model, then refit on the trailing window at each unflagged vector.

    Per entity in vector order the model starts absent.  Each model is a
    ridge fit (alpha, standardised features) on the entity's unflagged
    vectors so far within ``[ts - window, ts]``, from trailing moments.
    The model used at a vector is the latest one fitted strictly before it,
    carried across time buckets through a small per-bucket table.
    """
    return adaptive_predictions(align_asof(readings, [*features, target], entity=entity), features, target, alpha, window_us, entity)


def adaptive_predictions(vectors: DataFrame, features: Sequence[str], target: str, alpha: float = 1.0,
                         window_us: int = 7 * DAY_US, entity: Sequence[str] = ("device",)) -> DataFrame:
    """``ridge_adaptive`` over as-of vectors."""
    f = dict(enumerate(features, 1))
    ok = ~F.col("flagged")
    values = {**{str(i): F.when(ok, F.col(c)) for i, c in f.items()}, "y": F.when(ok, F.col(target))}
    products = [(str(i), str(j)) for i, j in _pairs(len(f))] + [(str(i), "y") for i in f]
    sums = trailing_moments(vectors, list(entity), values, window_us, products, row_order=["reading_id"])
    n = F.when(ok, F.col("n"))
    sums = sums.select("*", *[_safe_std(F.sqrt(F.col(f"sum_{i}_{i}") / n)).alias(f"_s{i}") for i in f])
    fitted = _solve(sums, {(i, j): F.col(f"sum_{i}_{j}") / (F.col(f"_s{i}") * F.col(f"_s{j}")) for i, j in _pairs(len(f))},
                    [F.col(f"sum_{i}_y") / F.col(f"_s{i}") for i in f], alpha)
    model = F.when(ok, F.struct(F.col("mean_y").alias("b0"), *[c for i in f for c in (
        F.col(f"beta{i}").alias(f"b{i}"), F.col(f"mean_{i}").alias(f"m{i}"), F.col(f"_s{i}").alias(f"s{i}"))]))
    xm = fitted.select(*vectors.columns, "_bucket", model.alias("_model"))
    w_before = (Window.partitionBy(*entity, "_bucket").orderBy(*ORDER)
                .rowsBetween(Window.unboundedPreceding, -1))
    w_upto = (Window.partitionBy(*entity, "_bucket").orderBy(*ORDER)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    xm = (xm.withColumn("_prev", F.last("_model", ignorenulls=True).over(w_before))
          .withColumn("_run", F.last("_model", ignorenulls=True).over(w_upto)))
    xm = carry_forward(xm, list(entity), "_bucket", ORDER, ["_run"], fill=False)
    used = F.coalesce(F.col("_prev"), F.col("_cf__run"))
    pred = used["b0"] + sum(used[f"b{i}"] * (F.col(c) - used[f"m{i}"]) / used[f"s{i}"] for i, c in f.items())
    return xm.select("reading_id", *entity, "ts", F.col(target).alias(target), pred.alias("prediction"))
