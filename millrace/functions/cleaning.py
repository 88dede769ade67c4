"""Column expressions that repair values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; everything else passes through."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def rescale_where(c: str | Column, at_least: float, divisor: float) -> Column:
    """Repair a unit error once: values >= ``at_least`` are divided by ``divisor``."""
    c = col_of(c)
    return F.when(c >= at_least, c / divisor).otherwise(c)


def replace_sentinel(c: str | Column, condition: Column, value) -> Column:
    """Replace values meeting ``condition`` with ``value``."""
    c = col_of(c)
    return F.when(condition, F.lit(value)).otherwise(c)


def coerce_numeric(c: str | Column) -> Column:
    """Text to double; unparseable text and NaN become null."""
    c = col_of(c)
    trimmed = F.trim(c.cast("string"))
    # try_cast also accepts Java float suffixes such as '1d'; plain decimal text only.
    plain = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return nan_to_null(F.when(plain, trimmed.try_cast("double")))


def present_flag(c: str | Column) -> Column:
    """1 where a value is present (NaN counts as present), else 0."""
    return col_of(c).isNotNull().cast("int")
