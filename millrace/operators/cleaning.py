"""Table cleaning: projection, deduplication, imputation and presence flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.cleaning import present_flag

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep or drop named columns; an unknown name is an error (``drop`` alone ignores them)."""
    names = set(df.columns)
    unknown = [c for c in (*(keep or ()), *(drop or ())) if c not in names]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Only the numeric (``kind='numeric'``) or only the string (``kind='string'``) columns."""
    if kind == "numeric":
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    elif kind == "string":
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError("kind must be 'numeric' or 'string'")
    return df.select(*[c for c in cols if c not in set(exclude)])


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key in ``order_by`` order.

    A ``min_by`` aggregate keeps the first row with partial aggregation before
    the shuffle, so a key with many rows never gathers them in one place.
    """
    others = [c for c in df.columns if c not in set(keys)]
    order = F.struct(*[F.col(c) for c in order_by])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_first"))
            .select(*keys, "_first.*").select(*df.columns))


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of columns in one aggregate (a single small row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def column_medians(df: DataFrame, cols: Sequence[str], exact: bool = True,
                   accuracy: int = 10000) -> dict[str, float | None]:
    """Exact interpolated medians (bounded per task, see ``exact_quantiles``) or approximate ones."""
    if exact:
        from millrace.operators.quantiles import exact_quantiles_of
        return {c: (q[0] if q is not None else None) for c, q in exact_quantiles_of(df, cols, [0.5]).items()}
    aggs = [F.percentile_approx(F.col(c), F.lit(0.5), F.lit(accuracy)).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    return {c: row[c] for c in cols}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column with its fitted value (a literal, so no join is needed)."""
    out = df
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)))
    return out


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill gaps with the column mean."""
    return fill_values(df, column_means(df, cols))


def impute_median(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Fill gaps with the exact interpolated median (``exact=False`` for an approximate one)."""
    return fill_values(df, column_medians(df, cols, exact))


def coalesce_columns(primary: str | Column, fallback: str | Column) -> Column:
    """First present value of two equivalent columns."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(p, f)


def presence_flags(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``<c>_present`` is 1 where a value is present (NaN and text such as 'n/a' count), else 0."""
    return df.select(*keep, *[present_flag(c).alias(f"{c}_present") for c in cols])


def time_range(df: DataFrame, start=None, end=None, ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end``; either bound may be omitted.  Pushed to the scan."""
    out = df
    if start is not None:
        out = out.where(F.col(ts_col) >= F.to_timestamp(F.lit(start)))
    if end is not None:
        out = out.where(F.col(ts_col) <= F.to_timestamp(F.lit(end)))
    return out
