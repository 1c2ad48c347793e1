"""Credit feature jobs over the application table.

Applications may be delivered twice; every job keeps one row per
application_id before deriving anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import features as FE
from stratum.functions.quantiles import exact_quantiles
from stratum.sources.tables import CREDIT_NUMERIC, applications, canonical_emotion, read_table


def credit_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five affordability ratios per application; a null operand or zero divisor gives null."""
    return FE.ratio_features(applications(spark, data_dir)).select("application_id", *FE.RATIO_NAMES)


def ordinal_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of the three category columns from the category dictionary (null when unmatched)."""
    dictionary = FE.category_dictionary(read_table(spark, data_dir, "category_ranks"))
    out = FE.ordinal_encode(applications(spark, data_dir), dictionary)
    return out.select("application_id", "education_num", "employment_num", "marital_num")


def label_codes(df: DataFrame, label: str = "label") -> DataFrame:
    """(label, label_id): 0-based alphabetical position among distinct non-null labels.

    The distinct labels are a small table (one row per class); the rank over it
    runs in one task by design.
    """
    distinct = df.select(label).where(F.col(label).isNotNull()).distinct()
    return distinct.select(label, (F.dense_rank().over(Window.orderBy(label)) - 1).cast("int").alias("label_id"))


def emotion_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical integer code of each clip's canonical emotion among those present, and the name decoded back."""
    clips = read_table(spark, data_dir, "speech_clips").select("clip_id", canonical_emotion("emotion").alias("label"))
    codes = label_codes(clips)
    encoded = clips.join(F.broadcast(codes), "label", "left")
    decoded = encoded.join(F.broadcast(codes.select(F.col("label").alias("decoded"), "label_id")), "label_id", "left")
    return decoded.select("clip_id", "label", "label_id", "decoded")


def clamp_credit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation, years employed, savings and debt-to-income clamped to their valid ranges, nulls kept."""
    return FE.clamp_credit_values(applications(spark, data_dir)).select(
        "application_id", "credit_utilisation", "employment_years", "savings", "debt_to_income")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the 13 numeric inputs with mean and population spread of the labelled applications."""
    rows = FE.complete_rows(applications(spark, data_dir), CREDIT_NUMERIC)
    scaler = FE.fit_scaler(rows.where(F.col("creditworthy").isNotNull()), CREDIT_NUMERIC)
    return scaler.transform(rows).select("application_id", *CREDIT_NUMERIC)


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 numeric inputs as one double array per labelled, complete application, with its label."""
    rows = FE.complete_rows(applications(spark, data_dir), CREDIT_NUMERIC + ["creditworthy"])
    return rows.select("application_id", FE.feature_array(CREDIT_NUMERIC).alias("features"),
                       F.col("creditworthy").alias("label"))


def class_slice(spark: SparkSession, data_dir: str, classes: tuple[int, ...] = (0,)) -> DataFrame:
    """Applications of the given classes with their score and debt-to-income ratio."""
    rows = applications(spark, data_dir).where(F.col("creditworthy").isin(list(classes)))
    return FE.ratio_features(rows).select("application_id", "creditworthy", "credit_score", "debt_to_income")


def global_stats_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table maxima of income, savings and debt and the exact median score on every application."""
    apps = applications(spark, data_dir)
    maxima = apps.agg(F.max("income").alias("max_income"), F.max("savings").alias("max_savings"),
                      F.max("total_debt").alias("max_total_debt"))
    med = exact_quantiles(apps, "credit_score", {"median_credit_score": 0.5}).select("median_credit_score")
    out = FE.with_global_stats(FE.with_global_stats(apps, maxima), med)
    return out.select("application_id", "income", "max_income", "savings", "max_savings", "total_debt",
                      "max_total_debt", "credit_score", "median_credit_score")


def credit_scorecard(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The noisy scorecard score of every application with the eight scorecard inputs."""
    return FE.scorecard(applications(spark, data_dir), seed=seed).select("application_id", "raw", "score")


def logistic_label_draw(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A stand-in creditworthiness label drawn from a logistic of the score around its exact median."""
    return FE.logistic_label(applications(spark, data_dir), seed=seed).select("application_id", "p", "label")


def score_with_fixed_weights(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None,
                             intercept: float | None = None) -> DataFrame:
    """Margin, probability and class of a given linear credit model for every complete application."""
    w = weights or FE.FIXED_WEIGHTS
    b = FE.FIXED_INTERCEPT if intercept is None else intercept
    return FE.score_linear(applications(spark, data_dir), w, b).select(
        "application_id", "margin", "score", "probabilities", "predicted")


DISTINCT_APPS_SQL = "WITH apps AS (SELECT DISTINCT ON (application_id) * FROM credit_applications)\n"

CREDIT_RATIO_FEATURES_SQL = DISTINCT_APPS_SQL + """
SELECT application_id,
       total_debt::DOUBLE / (income + 1) AS debt_to_income,
       monthly_expenses::DOUBLE / (income / 12 + 1) AS expense_to_income,
       savings::DOUBLE / (total_debt + 1) AS savings_to_debt,
       loan_amount::DOUBLE / (income + 1) AS loan_to_income,
       CASE WHEN loan_duration_months <> 0 THEN loan_amount::DOUBLE / loan_duration_months END AS monthly_loan_payment
FROM apps"""

ORDINAL_ENCODE_CATEGORIES_SQL = DISTINCT_APPS_SQL + """
, d AS (SELECT DISTINCT attribute, lower(replace(trim(category), '’', '''')) AS k, rank FROM category_ranks)
SELECT application_id,
  (SELECT rank FROM d WHERE attribute = 'education'
     AND k = lower(replace(regexp_replace(education, '^\\s+|\\s+$', '', 'g'), '’', ''''))) AS education_num,
  (SELECT rank FROM d WHERE attribute = 'employment_status'
     AND k = lower(replace(regexp_replace(employment_status, '^\\s+|\\s+$', '', 'g'), '’', ''''))) AS employment_num,
  (SELECT rank FROM d WHERE attribute = 'marital_status'
     AND k = lower(replace(regexp_replace(marital_status, '^\\s+|\\s+$', '', 'g'), '’', ''''))) AS marital_num
FROM apps"""

EMOTION_LABEL_CODES_SQL = """
WITH c AS (
  SELECT clip_id, CASE WHEN lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g'))
                     IN ('angry','calm','disgust','fearful','happy','neutral','sad','surprised')
                   THEN lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g')) END AS label
  FROM speech_clips
), codes AS (SELECT label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_id
             FROM (SELECT DISTINCT label FROM c WHERE label IS NOT NULL))
SELECT clip_id, c.label, codes.label_id, codes.label AS decoded FROM c LEFT JOIN codes USING (label)"""

CLAMP_CREDIT_VALUES_SQL = DISTINCT_APPS_SQL + """
SELECT application_id,
       CASE WHEN credit_utilisation < 0 THEN 0.0 WHEN credit_utilisation > 1 THEN 1.0 ELSE credit_utilisation END
         AS credit_utilisation,
       CASE WHEN employment_years < 0 THEN 0 WHEN employment_years > 45 THEN 45 ELSE employment_years END
         AS employment_years,
       CASE WHEN savings < 0 THEN 0 ELSE savings END AS savings,
       CASE WHEN total_debt::DOUBLE / (income + 1) < 0 THEN 0.0 WHEN total_debt::DOUBLE / (income + 1) > 5 THEN 5.0
            ELSE total_debt::DOUBLE / (income + 1) END AS debt_to_income
FROM apps"""

_NUM = ", ".join(CREDIT_NUMERIC)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CREDIT_NUMERIC)

STANDARDIZE_FEATURES_SQL = DISTINCT_APPS_SQL + f"""
, rows AS (SELECT * FROM apps WHERE {_COMPLETE})
, s AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS m_{c}, coalesce(nullif(stddev_pop({c}::DOUBLE), 0), 1) AS s_{c}" for c in CREDIT_NUMERIC)}
        FROM rows WHERE creditworthy IS NOT NULL)
SELECT application_id, {", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS {c}" for c in CREDIT_NUMERIC)}
FROM rows, s"""

ASSEMBLE_FEATURE_MATRIX_SQL = DISTINCT_APPS_SQL + f"""
SELECT application_id, [{", ".join(f"{c}::DOUBLE" for c in CREDIT_NUMERIC)}] AS features, creditworthy AS label
FROM apps WHERE creditworthy IS NOT NULL AND {_COMPLETE}"""

CLASS_SLICE_SQL = DISTINCT_APPS_SQL + """
SELECT application_id, creditworthy, credit_score, total_debt::DOUBLE / (income + 1) AS debt_to_income
FROM apps WHERE creditworthy IN (0)"""

GLOBAL_STATS_BROADCAST_SQL = DISTINCT_APPS_SQL + """
SELECT application_id, income, max(income) OVER () AS max_income, savings, max(savings) OVER () AS max_savings,
       total_debt, max(total_debt) OVER () AS max_total_debt, credit_score,
       (SELECT median(credit_score) FROM apps)::DOUBLE AS median_credit_score
FROM apps"""

SCORE_WITH_FIXED_WEIGHTS_SQL = DISTINCT_APPS_SQL + f"""
, m AS (SELECT application_id,
               {FE.FIXED_INTERCEPT!r} + {" + ".join(f"({FE.FIXED_WEIGHTS[c]!r}) * {c}::DOUBLE" for c in CREDIT_NUMERIC)} AS margin
        FROM apps WHERE {_COMPLETE})
SELECT application_id, margin, 1 / (1 + exp(-margin)) AS score,
       [1 - 1 / (1 + exp(-margin)), 1 / (1 + exp(-margin))] AS probabilities,
       CASE WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM m"""
