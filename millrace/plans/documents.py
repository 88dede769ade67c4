"""Document jobs: word tokens, sentences, language and sentiment over whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import EDGE_SPACE, WHITE_SPACE, WORD_CHARS
from millrace.operators import text as T
from millrace.sources.tables import load_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


WORD_TOKENS_SQL = f"""
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[{WORD_CHARS}]+|[^{WORD_CHARS}{WHITE_SPACE}]') AS toks
           FROM documents WHERE text IS NOT NULL)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM t, range(1, len(toks) + 1) r(i)
"""


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned word and punctuation tokens of every document."""
    return T.word_tokens(documents(spark, data_dir).select("doc_id", "text"), "doc_id", "text")


SPLIT_SENTENCES_SQL = f"""
WITH p AS (SELECT doc_id, string_split(regexp_replace(text, '([.!?])[{WHITE_SPACE}]+', '\\1' || chr(0), 'g'), chr(0)) AS parts
           FROM documents WHERE text IS NOT NULL),
s AS (SELECT doc_id, list_filter(list_transform(parts, lambda x: regexp_replace(x, '{EDGE_SPACE}', '', 'g')), lambda x: length(x) > 0) AS ss FROM p)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, ss[i] AS sentence FROM s, range(1, len(ss) + 1) r(i)
"""


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned sentences of every document."""
    return T.split_sentences(documents(spark, data_dir).select("doc_id", "text"), "doc_id", "text")


def language_words(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """The common words of each language, from the fixed table of word lists."""
    lists = load_table(spark, data_dir, "word_lists").where("list != 'sentiment'")
    return {r["list"]: r["words"] for r in lists.groupBy("list").agg(F.sort_array(F.collect_set("word")).alias("words")).collect()}


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely language of each document by the common words it holds, or 'und'."""
    return T.detect_language(documents(spark, data_dir).select("doc_id", "text"), "doc_id", "text", language_words(spark, data_dir))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of English documents; other languages need translation."""
    words = load_table(spark, data_dir, "word_lists").where("list = 'sentiment'").collect()
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return T.sentiment_by_language(docs, "doc_id", "text", "lang", {r["word"]: (r["polarity"], r["subjectivity"]) for r in words})


def language_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often detection agrees with the recorded language, per recorded language."""
    docs = documents(spark, data_dir).select(F.struct("doc_id", "lang").alias("doc"), "text")
    detected = T.detect_language(docs, "doc", "text", language_words(spark, data_dir))
    return detected.groupBy(F.col("doc.lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("documents"), F.avg((F.col("language") == F.col("doc.lang")).cast("double")).alias("agreement"),
        F.count(F.when(F.col("language") == "und", 1)).alias("undetermined"))
