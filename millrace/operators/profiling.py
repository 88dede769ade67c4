"""Table profiling: numeric summaries, column profiles and distinct values, each in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.cleaning import select_by_type


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample std (null under 2 values), min, quartiles, max.

    All columns are summarised by a single aggregate; quartiles are exact
    interpolated percentiles (found in bounded steps by ``exact_quantiles``),
    or approximate ones (rank error at most ``1/accuracy`` of the count).
    """
    cols = list(cols) if cols is not None else select_by_type(df, "numeric").columns
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if exact:
        from millrace.operators.quantiles import exact_quantiles_of
        # Exact quartiles without one task holding every distinct value; three literals per column.
        found = exact_quantiles_of(df, cols, [0.25, 0.5, 0.75])
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        if exact:
            q = (F.array(*[F.lit(float(v)) for v in found[c]]) if found[c] is not None
                 else F.lit(None).cast("array<double>"))
        else:
            q = F.percentile_approx(x, probs, F.lit(accuracy))
        parts.append(F.struct(F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                              F.stddev_samp(x).alias("std"), F.min(x).alias("min"), q.alias("_q"),
                              F.max(x).alias("max")))
    one = df.agg(F.array(*parts).alias("_s"))
    return (one.select(F.inline("_s"))
            .select("column", "count", "mean", "std", "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: its simple type name, non-null count (NaN counts as present) and the row count."""
    types = dict(df.dtypes)
    counts = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.count(F.col(c)).alias("non_null"))
              for c in df.columns]
    one = df.agg(F.array(*counts).alias("_c"), F.count(F.lit(1)).alias("rows"))
    return one.select(F.inline("_c"), "rows")


def distinct_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each distinct value of each string column with its row count, null included."""
    cols = list(cols) if cols is not None else select_by_type(df, "string").columns
    long = df.select(*cols).unpivot([], cols, "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
