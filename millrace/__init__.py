"""millrace: PySpark jobs for plant sensor feeds, tabular preparation and review text.

Every operator takes and returns a Spark ``DataFrame`` and is written with
built-in column expressions, windows, joins and aggregates so that Catalyst
plans it and the work is spread over the cluster.
"""

__all__ = ["session"]
