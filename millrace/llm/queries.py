"""The training-data operators applied to whole tables.

Each function takes ``(spark, data_dir)``, reads the Parquet tables
``documents``, ``labels``, ``embeddings`` or ``pages`` there and returns one
row per document, piece, finding or page.  ``verify_documents`` takes the documents
themselves, with the copies to check.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from millrace.llm import (
    archives, inner_products, merkle, mixing, near_duplicates, neighbours, packing, quality, repeats, secret_scan, sharding, toxicity,
)
from millrace.session import materialize, work_dir

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes or more stay only where they first occur."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"), least=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in as few sequences of 2048 tokens as possible."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"), tokenizer_path())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece", "start", "ids_crc32"])


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class and the number of documents it is linked to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings that look like secrets, and whether a forest trained on the clear cases takes them for one."""
    found = materialize(secret_scan.scan(table(spark, data_dir, "documents")))
    forest = secret_scan.fit(secret_scan.known_findings(found))
    return secret_scan.score(found, forest).select(
        "doc_id", "start", F.length("secret").alias("n_chars"), "secret", "score", (F.col("score") >= 0.5).alias("is_secret"))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity by a classifier that learns from the labels of the other four fifths."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.scorer(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by exact Euclidean distance."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of largest inner product with every fiftieth one, after rounding down to 256ths."""
    vectors = table(spark, data_dir, "embeddings")
    return inner_products.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5, 256.0)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it passes the rules of its language and source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judge(table(spark, data_dir, "documents")).select("doc_id", *counts, "base_failed", "kept")


def source_weights(docs: DataFrame) -> DataFrame:
    """``SOURCE_WEIGHTS`` dealt to the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(SOURCE_WEIGHTS)))
    return docs.select("source").distinct().withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by ``SOURCE_WEIGHTS`` takes."""
    docs = table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, source_weights(docs)).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, in the order of the captures' merged index.

    The table has no capture times, so pages count as captured one second
    after another by their id.
    """
    pages = table(spark, data_dir, "pages")
    path = work_dir(spark, "archives") + "/pages"
    second = F.coalesce(F.pmod("page_id", F.lit(1_000_000_000)), F.lit(0))
    mark = archives.write_archives(pages, path, F.timestamp_seconds(F.lit(1_735_689_600) + second))
    captures = archives.read_archives(spark, path, mark).withColumn("url_key", archives.url_key(F.col("url"))).drop("payload", "url")
    return archives.merge_index(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "position", "url_key", "captured_at")


#: What a document's hash in the manifest covers.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def verify_documents(docs: DataFrame, copies: str = "text") -> DataFrame:
    """A manifest of the documents, one tree per source, and whether the texts in column ``copies`` still match it."""
    columns = [F.col(c) for c in MANIFEST_COLUMNS]
    return merkle.manifest(docs, "doc_id", "source", merkle.row_hash(columns), merkle.row_hash([*columns[:-1], F.col(copies)]))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in one of 40 shards that keep equal texts together and differ by one document at most."""
    return sharding.assign_shards(table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
