"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept; ``data_dir`` holds the label table that the toxicity classifier
learns from.  All stages but the last return the columns of ``documents``.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from millrace.llm.queries import source_weights, table, tokenizer_path
from millrace.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier takes for toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys and passwords in the texts and count their characters anew."""
    clean = secret_scan.redact_corpus(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mix(docs, source_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()), ["doc_id", "piece", "start"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
