"""Timestamp parsing and date arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.cleaning import col_of

# ISO instants with 'Z' or an offset, optional fraction; and zone-less 'yyyy-MM-dd HH:mm:ss' read as UTC.
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_timestamps_utc(c: str | Column) -> Column:
    """Timestamp text to an instant; anything else (or null) gives null.

    Accepts ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with ``Z`` or ``+HH:MM``/``-HH:MM``,
    and ``yyyy-MM-dd HH:mm:ss`` with no zone, taken as UTC.  Of a longer
    fraction the microseconds count.
    """
    c = col_of(c)
    zoned = F.try_to_timestamp(F.regexp_replace(c, r"(\.\d{6})\d+", "$1"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    plain = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return (F.when(c.rlike(_ISO_ZONED), zoned)
            .when(c.rlike(_PLAIN_UTC), plain))


def parse_birth_date(c: str | Column) -> Column:
    """A birth date from ``yyyy-MM-dd`` or ``M/d/yy`` (two-digit years read as 20yy); other text is null."""
    c = col_of(c)
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    short = F.try_to_timestamp(c, F.lit("M/d/yy"))
    return (F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso)
            .when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), short))


def age_in_years(birth: Column, as_of: str, seconds_per_year: int) -> Column:
    """Whole years from birth (midnight UTC) to ``as_of``; a birth not before ``as_of`` moves back 100 years."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    shifted = F.when(birth >= as_of_ts, F.add_months(birth, -1200).cast("timestamp")).otherwise(birth)
    seconds = F.unix_seconds(as_of_ts) - F.unix_seconds(shifted)
    return F.floor(seconds / F.lit(seconds_per_year)).cast("int")
