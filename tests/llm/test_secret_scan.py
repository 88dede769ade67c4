"""Held-out accuracy of the secret scan on labelled findings, and redaction.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from millrace.llm import secret_scan as scan

LETTERS, HEX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef"


def made_up(seed, n):
    """Texts with one made-up secret or one harmless string each."""
    rng = random.Random(seed)
    some = lambda chars, k: "".join(rng.choice(chars) for _ in range(k - 1)) + "7"
    word = lambda: rng.choice("river stone paper cloud table light green seven".split())
    prose = lambda: " ".join(word() for _ in range(rng.randint(2, 12)))
    secrets = [lambda: f"AKIA{some(LETTERS[:26], 16)}", lambda: f"password={some(LETTERS, 14)}", lambda: f'token = "{some(HEX, 40)}"',
               lambda: f"api_key: {some(LETTERS, 32)}"]
    others = [lambda: f"{word()}.{word()}7@mail3.example.com", lambda: f"commit {some(HEX, 40)}", lambda: "192.168.100.117",
              lambda: f"www.example.com/{word()}/{rng.randint(1, 99999)}", lambda: f"sha256: {some(HEX, 64)}", lambda: "2024-11-05T10:22:31"]
    rows = []
    for i in range(n):
        label = int(rng.random() < 0.5)
        rows.append((i, f"{prose()} {rng.choice(secrets if label else others)()} {prose()}", label))
    return rows


def test_held_out_accuracy(spark):
    table = lambda seed, n: spark.createDataFrame(made_up(seed, n), "doc_id long, text string, label int")
    train, test = table(1, 600), table(2, 400)
    found = scan.scan(train).join(train.select("doc_id", "label"), "doc_id")
    forest = scan.fit(found)
    judged = scan.score(scan.scan(test), forest).join(test, "doc_id")
    n, right = judged.agg(F.count("*"), F.sum(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()
    assert n >= 380 and right >= 0.97 * n

    # Without labels by hand, the corpus's own clear cases teach nearly as well.
    own = scan.score(scan.scan(test), scan.fit_on_corpus(train)).join(test, "doc_id")
    assert own.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count() >= 0.95 * n


def test_redaction_and_odd_rows(spark):
    rows = made_up(3, 200)
    docs = spark.createDataFrame([(t, i, "x") for i, t, _ in rows] + [(None, None, None), ("", 5, "x"), ("é" * 50_000, 5, "x")],
                                 "text string, doc_id long, secret string")
    forest = scan.fit_on_corpus(docs)
    out = scan.redact(docs, forest)
    assert out.columns == docs.columns and out.count() == docs.count()
    by_id = {r.doc_id: r.text for r in out.where("doc_id > 5").collect()}
    assert all(("[secret]" in by_id[i]) == bool(label) for i, _, label in rows if i > 5)
    assert all(by_id[i] == text for i, text, label in rows if i > 5 and not label)
    assert out.where("text is null").count() == 1
    key = "AKIA" + "B7" * 8
    twice = spark.createDataFrame([(1, f"{key} and {key}")], "doc_id long, text string")
    assert scan.redact(twice, forest).first().text == "[secret] and [secret]"


def test_every_place_is_found_and_judged(spark):
    key, other = "0123456789abcdef" * 2 + "01234567", "fedcba9876543210" * 2 + "76543210"
    text = f"é😀 commit {key} then {other} and token = \"{key}\", commit {other} {other}"
    found = scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [f.secret for f in found] == [key, other, key, other, other]
    assert all(text[f.start - 1:].startswith(f.secret) and f.before == text[max(0, f.start - 41):f.start - 1] for f in found)
    forest = scan.fit_on_corpus(spark.createDataFrame(made_up(4, 400), "doc_id long, text string, label int"))
    clean = scan.redact(spark.createDataFrame([(1, text)], "doc_id long, text string"), forest).first().text
    assert key not in clean and clean.count("[secret]") == 2 and f"commit {other}" in clean


def test_any_assigned_value_is_found(spark):
    # Made-up credentials, each with the text before and after it.
    cases = [("password=", "hunter2", " now"), ("password: ", "Tr0ub4dor&3", ", then hunter"), ('passwd = "', "correct-horse-battery", '"'),
             ("api_key=", "AbCdEfGhIjKlMnOpQrStUv", "&user=me"), ('{"dbPassword": "', 'two words, \\"quoted\\"', '", "user": "me"}'),
             ("river PWD='", "a b;c", "';"), ("(secret=", "x$y\\Ez", ")"), ("see token_7: ", "dragon", ". A dragon sleeps"),
             ("MY_LONG_SECRET_2023=", "pa,ss", "\nuser=me"), ('{\\"password\\": \\"', "hunter2", '\\"}')]
    docs = spark.createDataFrame([(i, "".join(c)) for i, c in enumerate(cases)], "doc_id long, text string")
    found = {(f.doc_id, f.start, f.secret) for f in scan.scan(docs).collect()}
    assert {(i, len(a) + 1, b) for i, (a, b, _) in enumerate(cases)} <= found
    forest = scan.fit_on_corpus(docs.unionByName(spark.createDataFrame(made_up(5, 400), "doc_id long, text string, label int").drop("label")))
    clean = {r.doc_id: r.text for r in scan.redact(docs, forest).collect()}
    assert all(clean[i].endswith(f"=[secret]{c}" if a.endswith("=") else f"{a}[secret]{c}") for i, (a, _, c) in enumerate(cases))
    again = spark.createDataFrame([(1, "password=hunter2, so hunter2 but not hunter22")], "doc_id long, text string")
    assert scan.redact(again, forest, mark="$1").first().text == "password=$1, so $1 but not hunter22"
    prose = spark.createDataFrame([(1, "Author: Smith. The tokenizer: fast, max_tokens=9, secretary: Jones")], "doc_id long, text string")
    assert scan.scan(prose).count() == 0


def test_one_or_no_label(spark):
    docs = spark.createDataFrame([(1, "password=abcdefgh12345 here")], "doc_id long, text string")
    assert scan.redact(docs, scan.fit_on_corpus(docs)).first().text == "password=[secret] here"
    empty = docs.where("false")
    assert scan.redact(docs, scan.fit_on_corpus(empty)).first().text == "password=[secret] here"
    assert scan.scan(empty).count() == 0


def test_plan_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    plan = scan.redact(spark.range(3).selectExpr("id", "'text' AS text"), scan.fit_on_corpus(docs))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_a_corpus_is_cleaned_with_one_search(spark):
    rows = [(i, text, "x", "y") for i, text, _ in made_up(6, 300)]
    rows += [(None, None, None, None), (1000, "", "x", "y"), (1001, "\x01 $0 \\ password=hunter2\x01 token: \x01", "x", "y")]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, _found string, _secrets string")
    clean = scan.redact_corpus(docs)
    apart = scan.redact(docs, scan.fit_on_corpus(docs))
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.exceptAll(apart).count() == apart.exceptAll(clean).count() == 0
    assert clean.where("text like '%[secret]%'").count() > 100 and clean.where("_found = 'x'").count() == docs.count() - 1
    assert scan.redact_corpus(docs.where("false")).count() == 0
