"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def rows_of(df_spark) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df_spark.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows_, key_cols: int | None = None, rel=1e-9, abs_=1e-9):
    assert len(spark_rows) == len(duck_rows_), f"row count {len(spark_rows)} != {len(duck_rows_)}"
    if key_cols:
        left = {tuple(r[:key_cols]): r for r in spark_rows}
        right = {tuple(r[:key_cols]): r for r in duck_rows_}
        assert left.keys() == right.keys(), "key sets differ"
        pairs = [(left[k], right[k]) for k in left]
    else:
        pairs = list(zip(sorted(spark_rows, key=_key), sorted(duck_rows_, key=_key)))
    bad = [(a, b) for a, b in pairs if len(a) != len(b) or not all(close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


TABLES = [
    "sensor_readings", "raw_readings", "series_mappings", "cycle_profile", "cycle_runs",
    "loan_applications", "hr_employees", "hr_survey", "student_records", "buyer_profiles",
    "reviews", "score_calls", "documents", "labels", "customer", "nation", "region", "supplier",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the data folder, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
