"""Loan application jobs: profiling, cleaning, coding, normalisation and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import codes as C
from millrace.functions.binning import encode_categories
from millrace.functions.cleaning import coerce_numeric, rescale_where
from millrace.operators import cleaning as CL
from millrace.operators import features as FE
from millrace.operators import profiling as PR
from millrace.operators.scoring import accuracy_report, stored_weights, weighted_probability
from millrace.session import materialize, work_dir
from millrace.sources import catalog, files
from millrace.sources.tables import load_table, table_path

LOAN_TABLE = "loan_applications"
NUMERIC_SUMMARY = ["currentloanamount", "creditscore", "annualincome", "bankruptcies", "taxliens"]
OFTEN_MISSING = ["creditscore", "annualincome", "bankruptcies", "taxliens", "yearsincurrentjob"]
PREPARED_NUMERIC = ["currentloanamount", "creditscore", "annualincome", "monthlydebt",
                    "monthssincelastdelinquent", "maximumopencredit", "bankruptcies", "taxliens",
                    "yearsincurrentjob_code", "purpose_code"]


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, LOAN_TABLE)


# ---------------------------------------------------------------- profiling

_SUMMARY_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"max({c}) AS max FROM loan_applications" for c in NUMERIC_SUMMARY)
DESCRIBE_NUMERIC_SQL = _SUMMARY_UNION


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the loan numeric columns."""
    return PR.describe_numeric(loans(spark, data_dir), NUMERIC_SUMMARY, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with approximate quartiles (rank error within 0.1% of the count)."""
    return PR.describe_numeric(loans(spark, data_dir), NUMERIC_SUMMARY, exact=False, accuracy=10000)


# Loan table columns with their Spark simple type names.
LOAN_COLUMNS = [
    ("row_id", "bigint"), ("loanid", "string"), ("currentloanamount", "double"), ("term", "string"),
    ("creditscore", "double"), ("yearsincurrentjob", "string"), ("homeownership", "string"),
    ("annualincome", "double"), ("purpose", "string"), ("monthlydebt", "string"),
    ("monthssincelastdelinquent", "string"), ("maximumopencredit", "string"), ("bankruptcies", "double"),
    ("taxliens", "double"),
]
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column, '{t}' AS type, count({n}) AS non_null, "
    f"(SELECT count(*) FROM loan_applications) AS rows FROM loan_applications" for n, t in LOAN_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of every loan column."""
    return PR.column_profile(loans(spark, data_dir))


LOAN_STRING_COLUMNS = ["loanid", "term", "yearsincurrentjob", "homeownership", "purpose", "monthlydebt",
                       "monthssincelastdelinquent", "maximumopencredit"]
DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*) AS rows FROM loan_applications GROUP BY {c}"
    for c in LOAN_STRING_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (missing included) of every text column with their row counts."""
    return PR.distinct_values(loans(spark, data_dir))


PRESENCE_FLAGS_SQL = "SELECT row_id, " + ", ".join(
    f"CAST({c} IS NOT NULL AS INTEGER) AS {c}_present" for c in OFTEN_MISSING) + " FROM loan_applications"


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which often-missing loan fields are present in each application."""
    return CL.presence_flags(loans(spark, data_dir), OFTEN_MISSING, keep=["row_id"])


ONE_HOT_ENCODE_SQL = """
WITH v AS (SELECT DISTINCT 'term' AS column, term AS category FROM loan_applications WHERE term IS NOT NULL
           UNION SELECT DISTINCT 'homeownership', homeownership FROM loan_applications WHERE homeownership IS NOT NULL),
l AS (SELECT row_id, 'term' AS column, term AS value FROM loan_applications
      UNION ALL SELECT row_id, 'homeownership', homeownership FROM loan_applications)
SELECT row_id, l.column, category, CAST(coalesce(value = category, false) AS INTEGER) AS indicator
FROM l JOIN v ON l.column = v.column
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of term and home ownership against a vocabulary fitted once on the whole table."""
    df = loans(spark, data_dir)
    vocab = FE.fit_vocabulary(df, ["term", "homeownership"])
    return FE.one_hot_long(df, ["row_id"], ["term", "homeownership"], vocab)


# ---------------------------------------------------------------- preparation

def prepare_loans(raw: DataFrame) -> DataFrame:
    """Clean, code and normalise loan applications into one row per loan.

    In order: the first application per ``loanid`` (smallest ``row_id``);
    credit scores of 1000 and above divided by 10 once; null bankruptcies
    filled with their mean and null creditscore, taxliens and annualincome
    with their exact medians, all over the deduplicated rows; months since
    delinquency 'NA' to '0'; three text columns to doubles (unparseable stays
    null); tenure and purpose codes; then ``<c>_norm`` for every numeric.
    """
    first = CL.dedupe_first(raw, ["loanid"], ["row_id"])
    fixed = first.withColumn("creditscore", rescale_where("creditscore", 1000, 10))
    fixed = CL.impute_mean(fixed, ["bankruptcies"])
    fixed = CL.impute_median(fixed, ["creditscore", "taxliens", "annualincome"])
    fixed = fixed.withColumn("monthssincelastdelinquent",
                             F.when(F.col("monthssincelastdelinquent") == "NA", F.lit("0"))
                             .otherwise(F.col("monthssincelastdelinquent")))
    for c in ["monthssincelastdelinquent", "monthlydebt", "maximumopencredit"]:
        fixed = fixed.withColumn(c, coerce_numeric(c))
    coded = (fixed.withColumn("yearsincurrentjob_code", encode_categories("yearsincurrentjob", C.YEARS_IN_JOB_CODES).cast("int"))
             .withColumn("purpose_code", encode_categories("purpose", C.PURPOSE_CODES).cast("int")))
    out = coded.select("loanid", "term", "homeownership", *[F.col(c).cast("double").alias(c) if not c.endswith("_code")
                                                             else F.col(c) for c in PREPARED_NUMERIC])
    return FE.normalize_mean_range(out, PREPARED_NUMERIC)


LOAN_PREPARE_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loanid ORDER BY row_id) AS k FROM loan_applications) WHERE k = 1),
r AS (SELECT * REPLACE (CASE WHEN creditscore >= 1000 THEN creditscore / 10 ELSE creditscore END AS creditscore) FROM f),
s AS (SELECT avg(bankruptcies) AS mb, quantile_cont(creditscore, 0.5) AS mc, quantile_cont(taxliens, 0.5) AS mt,
             quantile_cont(annualincome, 0.5) AS ma FROM r),
c AS (
  SELECT loanid, term, homeownership, currentloanamount, coalesce(creditscore, mc) AS creditscore,
         coalesce(annualincome, ma) AS annualincome,
         CASE WHEN regexp_full_match(trim(monthlydebt), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(monthlydebt) AS DOUBLE) END AS monthlydebt,
         CASE WHEN monthssincelastdelinquent = 'NA' THEN 0.0
              WHEN regexp_full_match(trim(monthssincelastdelinquent), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(monthssincelastdelinquent) AS DOUBLE) END AS monthssincelastdelinquent,
         CASE WHEN regexp_full_match(trim(maximumopencredit), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(maximumopencredit) AS DOUBLE) END AS maximumopencredit,
         coalesce(bankruptcies, mb) AS bankruptcies, coalesce(taxliens, mt) AS taxliens,
         CAST(CASE WHEN yearsincurrentjob IN ('< 1 year', 'n/a') THEN 0
              WHEN yearsincurrentjob IN ('1 year', '2 years', '3 years', '4 years') THEN 1
              WHEN yearsincurrentjob IN ('5 years', '6 years', '7 years') THEN 2
              WHEN yearsincurrentjob IN ('8 years', '9 years') THEN 3
              WHEN yearsincurrentjob = '10+ years' THEN 4 END AS INTEGER) AS yearsincurrentjob_code,
         CAST(CASE WHEN purpose IN ('other', 'Other', 'major_purchase') THEN 0
              WHEN purpose IN ('moving', 'vacation', 'Take a Trip') THEN 1
              WHEN purpose IN ('Business Loan', 'small_business') THEN 2
              WHEN purpose IN ('Home Improvements', 'Buy a Car', 'Buy House') THEN 3
              WHEN purpose = 'Debt Consolidation' THEN 4
              WHEN purpose IN ('Educational Expenses', 'wedding', 'Medical Bills', 'renewable_energy') THEN 5 END AS INTEGER) AS purpose_code
  FROM r, s)
SELECT *, """ + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN NULL ELSE ({c} - avg({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}_norm"
    for c in PREPARED_NUMERIC) + " FROM c"


def loan_prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 database: str = "millrace_sources") -> DataFrame:
    """Read the loan table from the catalog, prepare it and write UTF-8 CSV with a header.

    The returned rows are those read back from the CSV output.
    """
    name = catalog.register_parquet_table(spark, database, LOAN_TABLE, table_path(data_dir, LOAN_TABLE))
    prepared = prepare_loans(catalog.table_scan(spark, name))
    out_dir = out_dir or f"{work_dir(spark, 'loan_prepare')}/prepared_csv"
    files.csv_sink(prepared, out_dir)
    return files.csv_scan(spark, out_dir, schema=prepared.schema)


LOAN_CSV_ROUND_TRIP_SQL = "SELECT * FROM loan_applications"


def loan_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the loan table as CSV with a header and read it back with its schema."""
    df = loans(spark, data_dir)
    out_dir = out_dir or f"{work_dir(spark, 'loan_csv_round_trip')}/loans_csv"
    files.csv_sink(df, out_dir)
    return files.csv_scan(spark, out_dir, schema=df.schema)


# ---------------------------------------------------------------- scoring

ONE_HOT_COLUMNS = ["term", "homeownership"]


def loan_classifier(max_iter: int = 100, reg_param: float = 0.0):
    """An unfitted loan classifier: one-hot codes, mean imputation, logistic regression.

    ``term`` and ``homeownership`` are indexed and one-hot coded with their
    vocabulary learned at fit time and saved with the model, so a lone
    request row is coded exactly as the whole table was (unseen or missing
    categories get an indicator of their own).  The numeric prepared columns,
    ``purpose_code`` and ``yearsincurrentjob_code`` included, are mean-imputed
    with means also stored in the model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    indexed = [f"_{c}_index" for c in ONE_HOT_COLUMNS]
    onehot = [f"_{c}_onehot" for c in ONE_HOT_COLUMNS]
    imputed = [f"_{c}_imputed" for c in PREPARED_NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=ONE_HOT_COLUMNS, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=False, handleInvalid="keep"),
        Imputer(inputCols=PREPARED_NUMERIC, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=[*imputed, *onehot], outputCol="_features", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=reg_param),
    ])


def fit_loan_classifier(labelled: DataFrame, label: str, path: str, max_iter: int = 100,
                        reg_param: float = 0.0):
    """Fit the loan classifier on prepared loans with a 0/1 ``label`` column and save it at ``path``.

    Rows without a label are left out.  Fitting is distributed (Spark ML
    aggregates gradients over partitions); only the coefficients reach the
    driver.
    """
    train = (labelled.where(F.col(label).isNotNull())
             .select(*ONE_HOT_COLUMNS, *[F.col(c).cast("double").alias(c) for c in PREPARED_NUMERIC],
                     F.col(label).cast("double").alias("_label")))
    model = loan_classifier(max_iter, reg_param).fit(train)
    model.write().overwrite().save(path)
    return model


def score_prepared_loans(prepared: DataFrame, model_path: str, keep: tuple[str, ...] = ("loanid",)) -> DataFrame:
    """``keep`` columns with the stored classifier's 0/1 prediction and the probability of 1."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    model = PipelineModel.load(model_path)
    rows = prepared.select(*keep, *[c for c in ONE_HOT_COLUMNS if c not in keep],
                           *[F.col(c).cast("double").alias(c) for c in PREPARED_NUMERIC if c not in keep])
    scored = model.transform(rows)
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def loan_score(spark: SparkSession, data_dir: str, database: str = "millrace_sources") -> DataFrame:
    """Score every loan with the classifier in ``stored_models``: one row per ``loanid`` with prediction and probability.

    The loan table is read from the catalog and prepared as for the CSV
    export (first application per loan, cleaned, purpose and tenure coded).
    """
    name = catalog.register_parquet_table(spark, database, LOAN_TABLE, table_path(data_dir, LOAN_TABLE))
    weights = stored_weights(load_table(spark, data_dir, "stored_models"), "loan")
    scored = prepare_loans(catalog.table_scan(spark, name)).select("loanid", weighted_probability(weights).alias("probability"))
    return scored.select("loanid", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def loan_grant_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn the lender's decisions and score every loan, undecided ones included.

    A loan's decision is that on its first application.  A fifth of the
    decided loans, by a hash of ``loanid``, is held out.  ``out_dir`` gets the fitted ``model`` (see
    ``score_prepared_loans``) and ``accuracy`` on the held-out loans.
    """
    out_dir = out_dir or work_dir(spark, "loan_grant_model")
    raw = loans(spark, data_dir)
    decided = raw.groupBy("loanid").agg(F.min("row_id").alias("row_id")).join(
        load_table(spark, data_dir, "loan_decisions"), "row_id", "left").select("loanid", "granted")
    role = F.when(F.col("granted").isNull(), "open").otherwise(FE.split_side("loanid", 0.2))
    rows = materialize(prepare_loans(raw).join(decided, "loanid").withColumn("role", role))
    fit_loan_classifier(rows.where("role = 'train'"), "granted", f"{out_dir}/model")
    scored = score_prepared_loans(rows, f"{out_dir}/model", ("loanid", "role", "granted")).withColumn(
        "prediction", F.col("probability") > 0.5)
    accuracy_report(scored.where("role = 'test'"), "granted", ["probability"]).write.mode("overwrite").parquet(f"{out_dir}/accuracy")
    return scored.select("loanid", "role", "granted", "probability", "prediction")
