"""File sources and sinks: CSV, tab-separated text, JSON readings and token corpora.

CSV is written the standard way: a header line, fields quoted when they
hold the separator, a quote or a line break, quotes doubled, null as an
empty unquoted field and an empty string as ``""``.  Reading uses an
explicit schema and tells an empty unquoted field (null) apart from a quoted
empty one (empty string).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.numbering import range_numbered

# A value no real field holds, so that only unquoted empty fields read as null.
_NULL_MARK = "\u0000"

READING_RECORD_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", quote_all: bool = False, sep: str = ",",
             header: bool = True, index: str | None = None, order: Sequence[str | Column] = ()) -> None:
    """Write UTF-8 CSV with a header; leading and trailing spaces are kept.

    With ``index``, a first column of that name numbers the rows 0, 1, 2, ... in
    ``order``, through all files in turn.
    """
    if index:
        df = range_numbered(df, order, index)
    (df.write.mode(mode)
     .option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("quoteAll", quote_all).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True,
             sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read CSV with the given schema (inference only when none is given).

    ``multi_line`` allows quoted line breaks; it reads each file whole, so
    parallelism comes from the number of files rather than splits.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line).option("nullValue", _NULL_MARK).option("encoding", "UTF-8")
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def tsv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless tab-separated text; fields holding a tab, quote or line break are quoted."""
    csv_sink(df, path, mode=mode, sep="\t", header=False)


def tsv_to_csv(spark: SparkSession, src: str, dst: str, schema: T.StructType | str) -> DataFrame:
    """Convert headerless TSV to fully quoted CSV with a header; skipped if ``dst`` exists.

    The conversion runs in parallel over the input files; ``mode('ignore')``
    leaves an existing target untouched.  Returns the target's rows.

    A quoted field can't tell null from empty text, so null text is written as
    ``\\N``, and text that reads so gets one more backslash.
    """
    rows = csv_scan(spark, src, schema=schema, header=False, sep="\t")
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    mark, marks = F.lit("\\N"), r"^\\+N$"
    csv_sink(rows.withColumns({c: F.when(F.col(c).isNull(), mark).when(
        F.col(c).rlike(marks), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts}), dst, mode="ignore", quote_all=True)
    return csv_scan(spark, dst, schema=schema).withColumns({c: F.when(F.col(c) == mark, F.lit(None)).when(
        F.col(c).rlike(marks), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)) for c in texts})


def json_readings_scan(spark: SparkSession, path: str, multi_line: bool = False,
                       with_file_info: bool = True) -> DataFrame:
    """JSON reading records ``timestamp, key, value`` with their source file and its modification time."""
    df = spark.read.schema(READING_RECORD_SCHEMA).option("multiLine", multi_line).json(path)
    if with_file_info:
        df = df.select("*", F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.file_modification_time").alias("file_modified"))
    return df


def token_corpus_sink(tokens: DataFrame, path: str, by: str, token: str = "token") -> None:
    """One plain-text output per class (a partition folder), one token per line, overwriting."""
    tokens.select(F.col(token).alias("value"), by).write.mode("overwrite").partitionBy(by).text(path)


def token_corpus_scan(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Read a token corpus back: one row per line with its class."""
    return spark.read.text(path).select(F.col(by), F.col("value").alias("token"))
