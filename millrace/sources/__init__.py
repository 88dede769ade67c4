"""Sources and sinks: Parquet tables, catalog tables, CSV/TSV/JSON files."""
