"""Review jobs: term tables, the per-class word-count classifier, splits, keyword hits and corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.codes import REVIEW_STOP_WORDS
from millrace.functions.text import WHITE_SPACE, terms
from millrace.operators import text as T
from millrace.operators.features import rating_class, split_side
from millrace.session import work_dir
from millrace.sources import files
from millrace.sources.tables import load_table

REVIEW_SCHEMA = "review_id bigint, rating int, text string"
_STOPS_SQL = "[" + ", ".join(f"'{w}'" for w in REVIEW_STOP_WORDS) + "]"
_TERMS_SQL = (f"list_transform(list_filter(regexp_extract_all(text, '[^{WHITE_SPACE}]+'), "
              f"lambda t: NOT list_contains({_STOPS_SQL}, t)), lambda t: lower(t))")
_CLASS_SQL = "CASE WHEN rating < 3 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "reviews")


TOKENIZE_TERMS_SQL = f"""
WITH t AS (SELECT review_id, {_TERMS_SQL} AS terms FROM reviews WHERE text IS NOT NULL)
SELECT review_id, CAST(i - 1 AS INTEGER) AS pos, terms[i] AS term FROM t, range(1, len(terms) + 1) r(i)
"""


def tokenize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned lower-case terms of each review after removing the stop words."""
    return T.tokenize_terms(reviews(spark, data_dir), "review_id", "text", REVIEW_STOP_WORDS)


_FIT_CTE = f"""
WITH l AS (SELECT review_id, {_CLASS_SQL} AS polarity, {_TERMS_SQL} AS terms FROM reviews
           WHERE rating IS NOT NULL AND text IS NOT NULL),
c AS (SELECT polarity, term, count(*) AS term_count FROM (SELECT polarity, unnest(terms) AS term FROM l) GROUP BY ALL),
k AS (SELECT polarity, sum(term_count) AS class_tokens, count(*) AS class_vocab FROM c GROUP BY polarity),
m AS (SELECT c.polarity, term, term_count, class_tokens, class_vocab FROM c JOIN k ON c.polarity = k.polarity)
"""

NAIVE_BAYES_FIT_SQL = _FIT_CTE + "SELECT * FROM m"


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per review class with each class's token total and own vocabulary size."""
    return T.naive_bayes_fit(T.labelled_terms(reviews(spark, data_dir)))


NAIVE_BAYES_CLASSIFY_SQL = _FIT_CTE + f"""
, tot AS (SELECT max(CASE WHEN polarity = 'Positive' THEN class_tokens + class_vocab END) AS np,
                 max(CASE WHEN polarity = 'Negative' THEN class_tokens + class_vocab END) AS nn FROM k)
, d AS (SELECT review_id, list_distinct({_TERMS_SQL}) AS terms FROM reviews WHERE text IS NOT NULL)
, dt AS (SELECT review_id, unnest(terms) AS term FROM d)
, v AS (SELECT term, sum(term_count) FILTER (WHERE polarity = 'Positive') AS cp,
               sum(term_count) FILTER (WHERE polarity = 'Negative') AS cn FROM m GROUP BY term)
, s AS (SELECT review_id, sum(ln((coalesce(cp, 0) + 1) / np)) AS sp, sum(ln((coalesce(cn, 0) + 1) / nn)) AS sn
        FROM dt LEFT JOIN v ON dt.term = v.term, tot GROUP BY review_id)
SELECT d.review_id, ln(0.5) + coalesce(sp, 0) AS log_pos, ln(0.5) + coalesce(sn, 0) AS log_neg,
       CASE WHEN ln(0.5) + coalesce(sp, 0) > ln(0.5) + coalesce(sn, 0) THEN 'Positive' ELSE 'Negative' END AS prediction
FROM d LEFT JOIN s ON d.review_id = s.review_id
"""


def naive_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every review with text Positive or Negative using the model fitted on all reviews."""
    df = reviews(spark, data_dir)
    model = T.naive_bayes_fit(T.labelled_terms(df))
    docs = df.where(F.col("text").isNotNull()).select(
        "review_id", terms("text", REVIEW_STOP_WORDS).alias("terms"))
    return T.naive_bayes_classify(docs, model, "review_id").select("review_id", "log_pos", "log_neg", "prediction")


def review_polarity_from_table(df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Fit on training reviews (review_id not divisible by 5) and label the held-out ones.

    Rows without a rating or text are dropped first.  Predictions are
    written as Parquet when ``out_dir`` is given and returned from there.
    """
    rows = df.where(F.col("rating").isNotNull() & F.col("text").isNotNull())
    held = F.col("review_id") % 5 == 0
    model = T.naive_bayes_fit(T.labelled_terms(rows.where(~held)))
    test = rows.where(held).select("review_id", rating_class("rating").alias("actual"),
                                   terms("text", REVIEW_STOP_WORDS).alias("terms"))
    scored = T.naive_bayes_classify(test, model, "review_id")
    out = (test.select("review_id", "actual").join(scored, "review_id")
           .select("review_id", "actual", "prediction", "log_pos", "log_neg"))
    if out_dir is None:
        return out
    out.write.mode("overwrite").parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir)


def review_polarity_from_tsv(spark: SparkSession, tsv_dir: str, work: str | None = None) -> DataFrame:
    """Convert headerless TSV reviews (review_id, rating, text) to CSV, fit, predict and write predictions."""
    work = work or work_dir(spark, "review_polarity")
    rows = files.tsv_to_csv(spark, tsv_dir, f"{work}/reviews_csv", REVIEW_SCHEMA)
    return review_polarity_from_table(rows, f"{work}/predictions")


REVIEW_POLARITY_SQL = f"""
WITH r AS (SELECT * FROM reviews WHERE rating IS NOT NULL AND text IS NOT NULL),
l AS (SELECT {_CLASS_SQL} AS polarity, {_TERMS_SQL} AS terms FROM r WHERE review_id % 5 <> 0),
c AS (SELECT polarity, term, count(*) AS term_count FROM (SELECT polarity, unnest(terms) AS term FROM l) GROUP BY ALL),
k AS (SELECT polarity, sum(term_count) + count(*) AS nv FROM c GROUP BY polarity),
tot AS (SELECT max(nv) FILTER (WHERE polarity = 'Positive') AS np, max(nv) FILTER (WHERE polarity = 'Negative') AS nn FROM k),
v AS (SELECT term, sum(term_count) FILTER (WHERE polarity = 'Positive') AS cp,
             sum(term_count) FILTER (WHERE polarity = 'Negative') AS cn FROM c GROUP BY term),
d AS (SELECT review_id, {_CLASS_SQL} AS actual, list_distinct({_TERMS_SQL}) AS terms FROM r WHERE review_id % 5 = 0),
dt AS (SELECT review_id, unnest(terms) AS term FROM d),
s AS (SELECT review_id, sum(ln((coalesce(cp, 0) + 1) / np)) AS sp, sum(ln((coalesce(cn, 0) + 1) / nn)) AS sn
      FROM dt LEFT JOIN v ON dt.term = v.term, tot GROUP BY review_id)
SELECT d.review_id, actual,
       CASE WHEN coalesce(sp, 0) > coalesce(sn, 0) THEN 'Positive' ELSE 'Negative' END AS prediction,
       ln(0.5) + coalesce(sp, 0) AS log_pos, ln(0.5) + coalesce(sn, 0) AS log_neg
FROM d LEFT JOIN s ON d.review_id = s.review_id
"""


REVIEW_SPLIT_TEST_FRACTION = 0.2


def review_split(spark: SparkSession, data_dir: str, test_fraction: float = REVIEW_SPLIT_TEST_FRACTION,
                 seed: int = 0) -> DataFrame:
    """Disjoint train/test sides from a hash of seed and review_id, about 80 to 20."""
    return reviews(spark, data_dir).select("review_id", split_side("review_id", test_fraction, seed).alias("side"))


KEYWORD_MATCH_SQL = """
SELECT review_id, CAST((length(text) - length(replace(text, 'great', ''))) / 5 AS INTEGER) AS hits
FROM reviews WHERE text IS NOT NULL AND contains(text, 'great')
"""


def keyword_match(spark: SparkSession, data_dir: str, keyword: str = "great") -> DataFrame:
    """Reviews containing the keyword anywhere, even inside a word, with the hit count."""
    return T.keyword_match(reviews(spark, data_dir), "review_id", "text", keyword)


TOKEN_CORPUS_SINK_SQL = f"""
WITH l AS (SELECT lower({_CLASS_SQL}) AS polarity, {_TERMS_SQL} AS terms FROM reviews
           WHERE rating IS NOT NULL AND text IS NOT NULL)
SELECT polarity, token, count(*) AS lines FROM (SELECT polarity, unnest(terms) AS token FROM l) GROUP BY ALL
"""


def token_corpus_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each class's review tokens as a one-token-per-line corpus and count lines read back."""
    out_dir = out_dir or f"{work_dir(spark, 'token_corpus')}/corpus"
    lab = T.labelled_terms(reviews(spark, data_dir)).select(
        F.lower("polarity").alias("polarity"), F.explode("terms").alias("token"))
    files.token_corpus_sink(lab, out_dir, "polarity")
    back = files.token_corpus_scan(spark, out_dir, "polarity")
    return back.groupBy("polarity", "token").agg(F.count(F.lit(1)).alias("lines"))
