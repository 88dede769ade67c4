"""Feature coding: one-hot indicators, quantile bins, normalisation, standardisation, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import small_side


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column as a ``(column, category)`` table."""
    long = df.unpivot([], list(cols), "column", "category")
    return long.where(F.col("category").isNotNull()).distinct()


def one_hot_long(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """One row per input row, column and category with a 0/1 indicator; null gives all zeros.

    The vocabulary is broadcast only within the row bound of ``small_side``.
    """
    long = df.select(*id_cols, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        list(id_cols), list(cols), "column", "value")
    return (long.join(small_side(vocabulary), "column")
            .select(*id_cols, "column", "category",
                    F.coalesce((F.col("value") == F.col("category")).cast("int"), F.lit(0)).alias("indicator")))


def one_hot_wide(df: DataFrame, cols: Sequence[str], vocabulary: dict[str, Sequence[str]]) -> DataFrame:
    """Append ``<column>_<category>`` 0/1 columns for a fitted vocabulary; none is dropped."""
    out = df
    for c in cols:
        for cat in sorted(vocabulary.get(c, ())):
            out = out.withColumn(f"{c}_{cat}", F.coalesce((F.col(c) == F.lit(cat)).cast("int"), F.lit(0)))
    return out


def vocabulary_dict(vocab: DataFrame) -> dict[str, list[str]]:
    """A fitted (bounded) vocabulary table as a plain mapping."""
    out: dict[str, list[str]] = {}
    for r in vocab.collect():
        out.setdefault(r["column"], []).append(r["category"])
    return out


def fit_quantile_cuts(df: DataFrame, col: str, probs: Sequence[float], exact: bool = True) -> list[float] | None:
    """Interpolated percentile cuts of a column, ignoring nulls (exact, or approximate on request)."""
    if exact:
        from millrace.operators.quantiles import exact_quantiles
        return exact_quantiles(df, col, probs)
    arr = F.array(*[F.lit(float(p)) for p in probs])
    row = df.agg(F.percentile_approx(F.col(col), arr, F.lit(10000)).alias("cuts")).first()
    return list(row["cuts"]) if row["cuts"] is not None else None


def quantile_band(c: str | Column, cuts: Sequence[float] | None) -> Column:
    """0 if x <= the first cut, otherwise the number of cuts <= x; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    if not cuts:
        return F.lit(None).cast("int")
    count = sum((c >= F.lit(float(v))).cast("int") for v in cuts)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c <= F.lit(float(cuts[0])), F.lit(0)).otherwise(count)


def normalize_mean_range(df: DataFrame, cols: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """Add ``<c>_norm = (c - mean) / (max - min)`` per column from one aggregate; null if max = min."""
    stats = df.agg(*[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)],
                   *[F.min(c).alias(f"min_{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"max_{i}") for i, c in enumerate(cols)]).first()
    out = df
    for i, c in enumerate(cols):
        mean, lo, hi = stats[f"mean_{i}"], stats[f"min_{i}"], stats[f"max_{i}"]
        if mean is None or lo is None or hi is None or hi == lo:
            expr = F.lit(None).cast("double")
        else:
            expr = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(f"{c}{suffix}", expr)
    return out


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(x - mean) / population std`` per group; a constant column uses scale 1."""
    stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                                *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    if not by:
        row = stats.first()
        out = df
        for c in cols:
            s = row[f"_s_{c}"]
            scale = s if s else 1.0
            out = out.withColumn(c, (F.col(c) - F.lit(row[f"_m_{c}"])) / F.lit(scale))
        return out
    out = df.join(stats, list(by))
    for c in cols:
        s = F.col(f"_s_{c}")
        out = out.withColumn(c, (F.col(c) - F.col(f"_m_{c}")) / F.when(s > 0, s).otherwise(F.lit(1.0)))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def rating_class(c: str | Column, labels: tuple[str, str, str] = ("Negative", "Neutral", "Positive")) -> Column:
    """Below 3 negative, 3 neutral, above 3 positive; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    neg, neu, pos = labels
    return F.when(c < 3, F.lit(neg)).when(c == 3, F.lit(neu)).when(c > 3, F.lit(pos))


def split_side(key: str | Column, test_fraction: float = 0.2, seed: int = 0) -> Column:
    """'test' or 'train' from a hash of the seed and the key alone.

    The side of a row never depends on partitioning, other rows or reruns;
    the test share converges to ``test_fraction``.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 12), 16, 10).cast("double")
    u = h / F.lit(float(16 ** 12))
    return F.when(u < F.lit(float(test_fraction)), F.lit("test")).otherwise(F.lit("train"))
