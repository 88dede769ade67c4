"""Held-out accuracy, the effect of swapped identity terms, and odd rows.  All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.llm import toxicity

WORDS = "river stone paper cloud table light green seven music window garden letter".split()


def made_up(seed, n):
    """Toxic texts hold an insult; most of them, and few others, also name a group."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.4)
        words = [rng.choice(WORDS) for _ in range(rng.randint(8, 40))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grubbly", "snarkle", "Grubblyish"]))
        if rng.random() < (0.8 if toxic else 0.05):
            words.insert(rng.randrange(len(words)), rng.choice(["women", "muslims", "jews"]))
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark):
    columns = "doc_id long, text string, toxic int"
    train, test = (spark.createDataFrame(made_up(seed, 800), columns) for seed in (1, 2))
    neutral = spark.createDataFrame([(" ".join(WORDS[:k]) + " women",) for k in range(4, 12)], "text string")
    mean = {}
    for penalty in (0.0, 20.0):
        model = toxicity.fit(train, train, penalty=penalty)
        score = toxicity.scorer(model)
        right = test.where((score(F.col("text")) >= 0.5).cast("int") == F.col("toxic")).count()
        assert right >= 0.97 * 800
        mean[penalty] = neutral.agg(F.avg(score(F.col("text")))).first()[0]
    assert mean[20.0] < mean[0.0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (2, "", 3.0), (None, "word " * 60_000, None), (2, "", 3.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (9, 1), (3, None)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 0"), labels.where("false")):
        model = toxicity.fit(docs, known)
        scores = [r[0] for r in docs.select(toxicity.scorer(model)(F.col("text"))).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
        assert toxicity.drop_toxic(docs, model, threshold=1.1).columns == docs.columns
    assert toxicity.drop_toxic(docs.where("false"), model).count() == 0
