"""Jobs over remote scoring calls: payload packing, unpacking and accuracy of returned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import scoring as SC
from millrace.operators.features import split_side
from millrace.session import work_dir
from millrace.sources.tables import load_table

REQUEST_FIELDS = {
    "gender": T.StringType(), "StageID": T.StringType(), "SectionID": T.StringType(),
    "raisedhands": T.IntegerType(), "VisITedResources": T.IntegerType(), "Discussion": T.IntegerType(),
    "StudentAbsenceDays": T.StringType(),
}
PAYLOAD_COLUMNS = ["CustomerID", "YearlyIncome", "TotalChildren", "HomeOwnerFlag"]


def encode_payload(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Buyer rows packed into JSON requests of column arrays, 100 buyers per request in CustomerID order."""
    buyers = load_table(spark, data_dir, "buyer_profiles").select(*PAYLOAD_COLUMNS)
    ranked = SC.ranks(buyers, "CustomerID")
    return SC.encode_columnar_payload(ranked, PAYLOAD_COLUMNS, "rank", batch_size)


DECODE_COLUMNAR_PAYLOAD_SQL = """
WITH p AS (SELECT call_id, try(request::JSON) AS j FROM score_calls WHERE try(json_valid(request))),
a AS (SELECT call_id,
        try(json_extract(j, '$.gender')::VARCHAR[]) AS gender, try(json_extract(j, '$.StageID')::VARCHAR[]) AS StageID,
        try(json_extract(j, '$.SectionID')::VARCHAR[]) AS SectionID, try(json_extract(j, '$.raisedhands')::INTEGER[]) AS raisedhands,
        try(json_extract(j, '$.VisITedResources')::INTEGER[]) AS VisITedResources,
        try(json_extract(j, '$.Discussion')::INTEGER[]) AS Discussion,
        try(json_extract(j, '$.StudentAbsenceDays')::VARCHAR[]) AS StudentAbsenceDays
      FROM p WHERE json_type(j) = 'OBJECT'),
n AS (SELECT *, greatest(coalesce(len(gender), 0), coalesce(len(StageID), 0), coalesce(len(SectionID), 0),
        coalesce(len(raisedhands), 0), coalesce(len(VisITedResources), 0), coalesce(len(Discussion), 0),
        coalesce(len(StudentAbsenceDays), 0)) AS m FROM a)
SELECT call_id, CAST(i - 1 AS INTEGER) AS pos, gender[i] AS gender, StageID[i] AS StageID, SectionID[i] AS SectionID,
       raisedhands[i] AS raisedhands, VisITedResources[i] AS VisITedResources, Discussion[i] AS Discussion,
       StudentAbsenceDays[i] AS StudentAbsenceDays
FROM n, range(1, m + 1) t(i)
"""


def decode_columnar_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per requested student from JSON requests of column arrays."""
    calls = load_table(spark, data_dir, "score_calls")
    return SC.decode_columnar_payload(calls, "request", REQUEST_FIELDS, keep=["call_id"])


DECODE_SCORED_RESPONSE_SQL = """
WITH p AS (SELECT call_id, try(json_extract(response, '$.Results.output1.value.Values')::VARCHAR[][]) AS v
           FROM score_calls WHERE try(json_valid(response)))
SELECT call_id, CAST(i - 1 AS INTEGER) AS pos, v[i][1] AS label, v[i][len(v[i])] AS prediction
FROM p, range(1, len(v) + 1) t(i)
WHERE v IS NOT NULL
"""


def decode_scored_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per returned example with its true label and the prediction."""
    calls = load_table(spark, data_dir, "score_calls")
    return SC.decode_scored_response(calls, "response", keep=["call_id"])


SCORING_ACCURACY_SQL = """
WITH p AS (SELECT call_id, CASE WHEN try(json_valid(response)) THEN
                  try(json_extract(response, '$.Results.output1.value.Values')::VARCHAR[][]) END AS v
           FROM score_calls),
e AS (SELECT v[i][1] AS label, v[i][len(v[i])] AS prediction FROM p, range(1, len(v) + 1) t(i) WHERE v IS NOT NULL)
SELECT (SELECT count(*) FROM p) AS calls, (SELECT count(*) FROM p WHERE v IS NULL) AS failed_calls,
       count(*) AS examples, count(*) FILTER (WHERE label = prediction) AS matches,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM e
"""


def scoring_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the returned labels match the true class, with failed calls counted.

    Each call contributes its example and match counts through array
    functions on its own response, so the whole job is one aggregate.
    """
    calls = load_table(spark, data_dir, "score_calls").select(SC.scored_values("response").alias("_v"))
    same = F.filter("_v", lambda r: F.coalesce(F.try_element_at(r, F.lit(1)) == F.try_element_at(r, F.lit(-1)),
                                                F.lit(False)))
    per_call = calls.select(F.col("_v").isNull().cast("int").alias("failed"),
                            F.coalesce(F.size("_v"), F.lit(0)).alias("n"),
                            F.coalesce(F.size(same), F.lit(0)).alias("m"))
    agg = per_call.agg(F.count(F.lit(1)).alias("calls"), F.sum("failed").cast("bigint").alias("failed_calls"),
                       F.sum("n").cast("bigint").alias("examples"), F.sum("m").cast("bigint").alias("matches"))
    return agg.withColumn("accuracy", F.try_divide(F.col("matches").cast("double"), F.col("examples").cast("double")))


STUDENT_TEXTS = [c for c, kind in REQUEST_FIELDS.items() if kind == T.StringType()]
STUDENT_NUMBERS = [c for c in REQUEST_FIELDS if c not in STUDENT_TEXTS]


def student_class_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a student classifier of our own and score the remote service's requests with it.

    It learns from the columns that requests carry.  A fifth of the students,
    by a hash of their id, is held out.  ``out_dir`` gets the fitted ``model`` and ``accuracy``: how
    often either classifier is right on the calls whose true label came back.
    """
    out_dir = out_dir or work_dir(spark, "student_class_model")
    fields = list(REQUEST_FIELDS)
    students = load_table(spark, data_dir, "student_records").select(
        F.lit("student").alias("source"), F.col("student_id").alias("id"), F.lit(0).alias("pos"),
        F.when(F.col("Class").isNotNull(), split_side("student_id", 0.2) == "test").alias("held_out"),
        F.col("Class").alias("label"), F.lit(None).cast("string").alias("remote"), *fields)
    SC.fit_class_pipeline(students.where("not held_out"), STUDENT_TEXTS, STUDENT_NUMBERS, "label", f"{out_dir}/model")
    answers = decode_scored_response(spark, data_dir).withColumnRenamed("prediction", "remote")
    calls = decode_columnar_payload(spark, data_dir).join(answers, ["call_id", "pos"], "left").select(
        F.lit("call").alias("source"), F.col("call_id").alias("id"), "pos", F.lit(None).cast("boolean").alias("held_out"), "label", "remote", *fields)
    scored = SC.predict_class(students.unionByName(calls), f"{out_dir}/model").drop(*fields)
    right = lambda c: F.avg(F.coalesce(F.col(c) == F.col("label"), F.lit(False)).cast("int")).alias(c)
    scored.where("source = 'call' and label is not null").agg(F.count("*").alias("rows"), right("prediction"), right("remote")).write.mode(
        "overwrite").parquet(f"{out_dir}/accuracy")
    return scored
