"""Catalog jobs: appending a month of readings and importing a source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import work_dir
from millrace.sources import catalog
from millrace.sources.tables import load_table, table_path

SOURCE_TABLES = ["sensor_readings", "raw_readings", "series_mappings", "cycle_profile", "cycle_runs",
                 "loan_applications", "hr_employees", "hr_survey", "student_records", "buyer_profiles",
                 "reviews", "score_calls"]
APPEND_FROM = "2025-03-01T00:00:00Z"

TABLE_APPEND_SQL = "SELECT reading_id, device, series, ts, value, is_abnormal, arrived FROM sensor_readings"


def table_append(spark: SparkSession, data_dir: str, database: str = "millrace_history",
                 table: str = "sensor_readings") -> DataFrame:
    """Create a catalog table of readings before March, append the later ones by name, return the table."""
    location = work_dir(spark, "table_append")
    catalog.ensure_database(spark, database, location)
    name = f"`{database}`.`{table}`"
    rows = load_table(spark, data_dir, "sensor_readings")
    cut = F.to_timestamp(F.lit(APPEND_FROM))
    catalog.create_table(rows.where(F.col("ts") < cut), name, path=f"{location}/{table}")
    later = rows.where(F.col("ts") >= cut)
    # Columns reversed on purpose: the append matches them to the target by name.
    catalog.table_append(later.select(*reversed(later.columns)), name)
    return spark.table(name)


WAREHOUSE_IMPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count" for t in SOURCE_TABLES)


def warehouse_import(spark: SparkSession, data_dir: str, database: str = "millrace_warehouse",
                     source: str = "millrace_operations") -> DataFrame:
    """Import every table that the source database lists into snappy Parquet catalog tables and report a manifest.

    The plant's operational tables are registered as the source database first.
    """
    for name in SOURCE_TABLES:
        catalog.register_parquet_table(spark, source, name, table_path(data_dir, name))
    return catalog.import_tables(spark, catalog.database_sources(spark, source), database, work_dir(spark, "warehouse_import"))
