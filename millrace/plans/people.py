"""Preparation jobs for student and prospective-buyer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import codes as C
from millrace.functions.binning import bin_edges, bin_labelled, relabel
from millrace.functions.timeparse import age_in_years, parse_birth_date
from millrace.sources.tables import load_table

STUDENT_COLUMNS = ["student_id", "gender", "NationalITy", "PlaceofBirth", "StageID", "GradeID", "SectionID",
                   "Topic", "Semester", "Relation", "raisedhands", "VisITedResources", "AnnouncementsView",
                   "Discussion", "ParentAnsweringSurvey", "ParentschoolSatisfaction", "StudentAbsenceDays", "Class"]


def prepare_students(df: DataFrame) -> DataFrame:
    """Categorical codes as strings, spelled-out class, activity counts binned by tens."""
    out = []
    for c in STUDENT_COLUMNS:
        if c in C.STUDENT_CODES:
            out.append(relabel(F.col(c), C.STUDENT_CODES[c]).alias(c))
        elif c == "Class":
            out.append(relabel(F.col(c), C.CLASS_LABELS).alias(c))
        elif c in C.ACTIVITY_COLUMNS:
            out.append(bin_edges(F.col(c), C.ACTIVITY_EDGES).cast("int").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _case(col: str, mapping: dict) -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {arms} ELSE {col} END AS {col}"


def _edges(col: str, edges) -> str:
    return f"CAST(CASE WHEN {col} IS NULL THEN NULL ELSE " + " + ".join(
        f"({col} > {e})::INT" for e in edges) + f" END AS INTEGER) AS {col}"


STUDENT_PREPARE_SQL = "SELECT " + ", ".join(
    _case(c, C.STUDENT_CODES[c]) if c in C.STUDENT_CODES else
    _case(c, C.CLASS_LABELS) if c == "Class" else
    _edges(c, C.ACTIVITY_EDGES) if c in C.ACTIVITY_COLUMNS else c
    for c in STUDENT_COLUMNS) + " FROM student_records"


def student_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code student records for a classifier."""
    return prepare_students(load_table(spark, data_dir, "student_records"))


ACTIVITY_GRADE_LABELS_SQL = """
SELECT student_id, CASE WHEN raisedhands > 0 AND raisedhands <= 25 THEN 'Low'
                        WHEN raisedhands > 25 AND raisedhands <= 50 THEN 'Okay'
                        WHEN raisedhands > 50 AND raisedhands <= 75 THEN 'Good'
                        WHEN raisedhands > 75 AND raisedhands <= 100 THEN 'Great' END AS raisedhands_grade
FROM student_records
"""


def activity_grade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade word of the raised-hand count by right-closed intervals."""
    df = load_table(spark, data_dir, "student_records")
    return df.select("student_id", bin_labelled("raisedhands", C.GRADE_EDGES, C.GRADE_LABELS).alias("raisedhands_grade"))


AS_OF = "2025-04-01T00:00:00Z"


def prepare_buyers(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Age, age band, income band, location and home-owner label per buyer."""
    age = age_in_years(parse_birth_date("BirthDate"), as_of, C.SECONDS_PER_YEAR)
    location = F.concat(F.col("City"), F.lit(" "), F.col("StateProvinceName"), F.lit(" "), F.col("CountryRegionName"))
    return (df.withColumn("age", age)
            .select("CustomerID", "age", bin_edges(F.col("age"), C.AGE_EDGES).cast("int").alias("age_bin"),
                    bin_edges(F.col("YearlyIncome"), C.INCOME_EDGES).cast("int").alias("income_bin"),
                    location.alias("location"),
                    relabel(F.col("HomeOwnerFlag"), C.HOME_OWNER_LABELS).alias("home_owner")))


BUYER_PREPARE_SQL = """
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(BirthDate, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(BirthDate, '%Y-%m-%d')
                 WHEN regexp_full_match(BirthDate, '\\d{1,2}/\\d{1,2}/\\d{2}') THEN
                   make_timestamp(2000 + CAST(split_part(BirthDate, '/', 3) AS INT), CAST(split_part(BirthDate, '/', 1) AS INT),
                                  CAST(split_part(BirthDate, '/', 2) AS INT), 0, 0, 0) END AS bd
  FROM buyer_profiles),
s AS (SELECT *, CASE WHEN bd >= TIMESTAMP '2025-04-01 00:00:00' THEN bd - INTERVAL 100 YEAR ELSE bd END AS bd2 FROM b),
a AS (SELECT *, CAST(floor((epoch(TIMESTAMP '2025-04-01 00:00:00') - epoch(bd2)) / 31556952) AS INTEGER) AS age FROM s)
SELECT CustomerID, age,
  CAST(CASE WHEN age IS NULL THEN NULL ELSE (age > 23)::INT + (age > 30)::INT + (age > 37)::INT + (age > 44)::INT
       + (age > 51)::INT + (age > 58)::INT + (age > 65)::INT END AS INTEGER) AS age_bin,
  CAST(CASE WHEN YearlyIncome IS NULL THEN NULL ELSE (YearlyIncome > 45000)::INT + (YearlyIncome > 70000)::INT
       + (YearlyIncome > 90000)::INT + (YearlyIncome > 120000)::INT END AS INTEGER) AS income_bin,
  City || ' ' || StateProvinceName || ' ' || CountryRegionName AS location,
  CASE WHEN HomeOwnerFlag = 1 THEN 'Yes' WHEN HomeOwnerFlag = 0 THEN 'No' ELSE CAST(HomeOwnerFlag AS VARCHAR) END AS home_owner
FROM a
"""


def buyer_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive age, age band, income band, location and home-owner label for each buyer."""
    return prepare_buyers(load_table(spark, data_dir, "buyer_profiles"))
