"""Catalog tables: scan, create, append by name, and bulk import of a source database.

Catalog tables are stored as snappy Parquet.  Their locations live under
the session's shared folder unless a warehouse location is configured.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def register_parquet_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Name an existing Parquet folder or file as an external catalog table; returns ``db.name``.

    A name already registered for another location is re-registered, so
    the table always reads ``path``.  Only the catalog entry of an external
    table is replaced; its files are untouched.  A managed table of the same
    name is an error.
    """
    ensure_database(spark, database)
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name IN ('Location', 'Type')").collect()
        info = {r["col_name"]: r["data_type"] for r in current}
        if info.get("Type", "").upper() != "EXTERNAL":
            raise ValueError(f"{database}.{name} is a managed table, not a registered folder")
        if info.get("Location", "").rstrip("/").removeprefix("file:") != path.rstrip("/").removeprefix("file:"):
            spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {full}")
    return f"{database}.{name}"


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a catalog table."""
    return spark.table(name)


def create_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite") -> None:
    """Create (or replace) a snappy Parquet catalog table from a DataFrame."""
    writer = df.write.mode(mode).format("parquet").option("compression", "snappy")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def table_append(df: DataFrame, name: str) -> None:
    """Insert rows into an existing table, matching columns by name whatever their order."""
    target_cols = df.sparkSession.table(name).columns
    missing = [c for c in target_cols if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack target columns {missing}")
    df.select(*target_cols).write.insertInto(name)


def import_tables(spark: SparkSession, sources: Mapping[str, DataFrame], database: str,
                  location: str | None = None) -> DataFrame:
    """Copy each source table to ``database.<name>`` as snappy Parquet and return a manifest.

    Reruns replace the tables.  The manifest counts the rows and columns of
    each written catalog table in one job.
    """
    ensure_database(spark, database, location)
    for name, df in sources.items():
        target = f"`{database}`.`{name.lower()}`"
        df.write.mode("overwrite").format("parquet").option("compression", "snappy").saveAsTable(target)
    parts = []
    for name in sources:
        t = spark.table(f"`{database}`.`{name.lower()}`")
        parts.append(t.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name.lower()).alias("table_name"), "row_count",
                             F.lit(len(t.columns)).cast("int").alias("column_count")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


def database_sources(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Every table that a catalog database lists; temporary views are none."""
    return {t.name: spark.table(f"`{database}`.`{t.name}`") for t in spark.catalog.listTables(database) if not t.isTemporary}


def jdbc_sources(spark: SparkSession, url: str, tables: Sequence[str], properties: dict | None = None,
                 partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                 partitions: int = 1) -> dict[str, DataFrame]:
    """Tables of a relational source read over JDBC, optionally split into parallel range reads."""
    props = dict(properties or {})
    out = {}
    for t in tables:
        if partition_column and partitions > 1:
            out[t] = spark.read.jdbc(url, t, column=partition_column, lowerBound=lower, upperBound=upper,
                                     numPartitions=partitions, properties=props)
        else:
            out[t] = spark.read.jdbc(url, t, properties=props)
    return out


def jdbc_table_names(spark: SparkSession, url: str, schema: str, properties: dict | None = None) -> list[str]:
    """List the base tables of a source schema from its information schema (a small catalog read)."""
    query = (f"(SELECT table_name FROM information_schema.tables WHERE table_schema = '{schema}' "
             f"AND table_type = 'BASE TABLE') t")
    rows = spark.read.jdbc(url, query, properties=dict(properties or {})).collect()
    return [r[0] for r in rows]


def import_jdbc_schema(spark: SparkSession, url: str, schema: str, database: str,
                       properties: dict | None = None, location: str | None = None,
                       split_by: Mapping[str, tuple[str, int, int, int]] | None = None) -> DataFrame:
    """Import every base table of a relational schema into snappy Parquet catalog tables.

    Tables are listed from the source's information schema, read over JDBC
    (a table named in ``split_by`` as ``(column, lower, upper, partitions)``
    is read by that many parallel range queries) and written as
    ``database.<table>``; the manifest counts the written rows and columns.
    """
    names = jdbc_table_names(spark, url, schema, properties)
    sources: dict[str, DataFrame] = {}
    for name in names:
        qualified = f"{schema}.{name}"
        if split_by and name in split_by:
            column, lower, upper, parts = split_by[name]
            read = jdbc_sources(spark, url, [qualified], properties, column, lower, upper, parts)
        else:
            read = jdbc_sources(spark, url, [qualified], properties)
        sources[name] = read[qualified]
    return import_tables(spark, sources, database, location)
