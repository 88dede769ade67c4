"""Text operators: term tables, per-class word-count classifier, keyword hits, languages, sentiment.

Texts are processed whole.  Token arrays are exploded only where rows per
token are the result; counts and model lookups are joins and grouped
aggregates, so no text or model passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import text as TX
from millrace.functions.codes import REVIEW_STOP_WORDS
from millrace.operators.features import rating_class
from millrace.operators.joins import small_side
from millrace.session import materialize


def tokenize_terms(df: DataFrame, id_col: str, text_col: str,
                   stop_words: Sequence[str] = REVIEW_STOP_WORDS) -> DataFrame:
    """One row per kept term: ``id, pos, term`` with positions counted over kept terms."""
    return (df.where(F.col(text_col).isNotNull())
            .select(id_col, F.posexplode(TX.terms(text_col, stop_words)).alias("pos", "term"))
            .select(id_col, F.col("pos").cast("int").alias("pos"), "term"))


def labelled_terms(df: DataFrame, rating_col: str = "rating", text_col: str = "text",
                   stop_words: Sequence[str] = REVIEW_STOP_WORDS) -> DataFrame:
    """``polarity, terms`` for rows with a rating and a text."""
    return (df.where(F.col(rating_col).isNotNull() & F.col(text_col).isNotNull())
            .select(rating_class(rating_col).alias("polarity"), TX.terms(text_col, stop_words).alias("terms")))


def naive_bayes_fit(labelled: DataFrame) -> DataFrame:
    """Per class and term: term count, the class's token total N_c and its own vocabulary size V_c."""
    counts = (labelled.select("polarity", F.explode("terms").alias("term"))
              .groupBy("polarity", "term").agg(F.count(F.lit(1)).alias("term_count")))
    totals = counts.groupBy("polarity").agg(F.sum("term_count").alias("class_tokens"),
                                            F.count(F.lit(1)).alias("class_vocab"))
    # One row per class: a broadcast of at most a handful of rows.
    return counts.join(F.broadcast(totals), "polarity")


def naive_bayes_classify(docs: DataFrame, model: DataFrame, id_col: str, terms_col: str = "terms",
                         positive: str = "Positive", negative: str = "Negative", prior: float = 0.5) -> DataFrame:
    """Log scores ``ln prior + sum over distinct terms of ln((count + 1) / (N_c + V_c))`` per class.

    Positive wins only when strictly greater; everything else (ties, empty
    text) is Negative.  The model is pivoted to one row per term and joined
    to each document's distinct terms, broadcast within the row bound of
    ``small_side`` and by a skew-split shuffle join beyond it.
    """
    def for_class(name, col):
        return F.when(F.col("polarity") == name, F.col(col))

    # Computed once; the class totals N_c + V_c and the row count come from it.
    vocab = materialize(model.groupBy("term").agg(
        F.sum(for_class(positive, "term_count")).alias("cp"),
        F.sum(for_class(negative, "term_count")).alias("cn"),
        F.max(for_class(positive, "class_tokens") + for_class(positive, "class_vocab")).alias("_np"),
        F.max(for_class(negative, "class_tokens") + for_class(negative, "class_vocab")).alias("_nn")))
    terms_n, n_pos, n_neg = vocab.agg(F.count(F.lit(1)), F.max("_np"), F.max("_nn")).first()
    # A class without training documents has no terms; its scores stay finite.
    n_pos, n_neg = float(n_pos or 1), float(n_neg or 1)
    vocab = vocab.select("term", "cp", "cn")
    doc_terms = docs.select(id_col, F.explode(F.array_distinct(terms_col)).alias("term"))
    # Common words sit in most documents; a broadcast vocabulary (when its row
    # count allows) keeps them from piling into a few tasks of a shuffle join.
    scored = (doc_terms.join(small_side(vocab, rows=terms_n), "term", "left")
              .groupBy(id_col)
              .agg(F.sum(F.log((F.coalesce("cp", F.lit(0)) + 1) / F.lit(n_pos))).alias("_sp"),
                   F.sum(F.log((F.coalesce("cn", F.lit(0)) + 1) / F.lit(n_neg))).alias("_sn")))
    base = math.log(prior)
    out = (docs.select(id_col).join(scored, id_col, "left")
           .select(id_col, (F.lit(base) + F.coalesce("_sp", F.lit(0.0))).alias("log_pos"),
                   (F.lit(base) + F.coalesce("_sn", F.lit(0.0))).alias("log_neg")))
    return out.withColumn("prediction", F.when(F.col("log_pos") > F.col("log_neg"), F.lit(positive))
                          .otherwise(F.lit(negative)))


def keyword_match(df: DataFrame, id_col: str, text_col: str, keyword: str) -> DataFrame:
    """Rows whose text holds the keyword anywhere (case-sensitive), with the hit count."""
    return (df.where(F.col(text_col).contains(keyword))
            .select(id_col, TX.occurrences(text_col, keyword).alias("hits")))


def word_tokens(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Positioned word and punctuation tokens, case kept."""
    return (df.where(F.col(text_col).isNotNull())
            .select(id_col, F.posexplode(TX.word_tokens(text_col)).alias("pos", "token"))
            .select(id_col, F.col("pos").cast("int").alias("pos"), "token"))


def split_sentences(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Positioned, trimmed, non-empty sentences."""
    return (df.where(F.col(text_col).isNotNull())
            .select(id_col, F.posexplode(TX.sentences(text_col)).alias("pos", "sentence"))
            .select(id_col, F.col("pos").cast("int").alias("pos"), "sentence"))


def _lower_words(text_col: str) -> Column:
    return TX.word_tokens(F.lower(F.coalesce(F.col(text_col), F.lit(""))))


def _among(words: Collection[str]):
    return lambda word: word.isin(*words)


def detect_language(df: DataFrame, id_col: str, text_col: str, profiles: Mapping[str, Collection[str]]) -> DataFrame:
    """Most likely language of each text by how many of its words each language's list has; 'und' without any.

    Ties go to the alphabetically first language; ``evidence`` is the number
    of words.  The lists are small and become part of the expression, so
    texts are neither shuffled nor joined.
    """
    counts = [F.struct(F.size(F.filter("words", _among(profiles[lang]))).alias("hits"), F.lit(-i).alias("rank"), F.lit(lang).alias("language"))
              for i, lang in enumerate(sorted(profiles))]
    # Most words are on no list, so only the others are looked up in each.
    listed = F.filter(_lower_words(text_col), _among(sorted(set().union(*profiles.values()))))
    best = df.select(id_col, listed.alias("words")).select(id_col, F.array_max(F.array(*counts)).alias("best"))
    return best.select(id_col, F.when(F.col("best.hits") > 0, F.col("best.language")).otherwise("und").alias("language"),
                       F.col("best.hits").cast("bigint").alias("evidence"))


def sentiment_by_language(df: DataFrame, id_col: str, text_col: str, lang_col: str, lexicon: Mapping[str, tuple[float, float]],
                          language: str = "en") -> DataFrame:
    """Mean polarity and subjectivity of the lexicon's words in texts of one language.

    Texts in others get ``needs_translation`` true and null scores; those
    without any of the words score 0.  As with ``detect_language``, texts stay where they are.
    """
    scores = F.create_map(*[x for word, (p, s) in lexicon.items() for x in (
        F.lit(word), F.struct(F.lit(float(p)).alias("polarity"), F.lit(float(s)).alias("subjectivity")))])
    known = F.coalesce(F.col(lang_col) == language, F.lit(False))
    found = df.select(id_col, F.col(lang_col).cast("string").alias("language"), known.alias("known"), F.when(
        known, F.filter(_lower_words(text_col), _among(list(lexicon)))).alias("words"))
    found = found.select(id_col, "language", "known", F.transform("words", lambda w: F.try_element_at(scores, w)).alias("hits"))
    mean = lambda name: F.when(F.col("known"), F.when(F.size("hits") > 0, F.aggregate(
        "hits", F.lit(0.0), lambda total, hit: total + hit[name]) / F.size("hits")).otherwise(0.0)).alias(name)
    return found.select(id_col, "language", (~F.col("known")).alias("needs_translation"), mean("polarity"), mean("subjectivity"),
                        F.when(F.col("known"), F.size("hits")).cast("bigint").alias("matched"))
