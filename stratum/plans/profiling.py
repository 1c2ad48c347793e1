"""Profiling jobs: class balance, dataset sizes, histograms, box statistics,
crosstabs, correlations, broker balance and ingestion completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.scalar import clamp, ratio
from stratum.operators import profile as PR
from stratum.sources.tables import applications, canonical_emotion, read_table

CORRELATION_COLUMNS = ["age", "income", "employment_years", "num_credit_lines", "credit_utilisation",
                       "num_late_payments", "num_defaults", "total_debt"]


def valid_clip() -> F.Column:
    """A clean speech matrix: 132 × 100 values present, no NaN, a known emotion."""
    feats = F.col("features")
    return (feats.isNotNull() & (F.col("n_coeffs") == 132) & (F.col("n_frames") == 100)
            & (F.size(feats) == F.col("n_coeffs") * F.col("n_frames"))
            & ~F.exists(feats, lambda x: F.isnan(x)) & canonical_emotion("emotion").isNotNull())


def labelled_image() -> F.Column:
    """A labelled 8 × 8 image with 64 non-null pixels."""
    px = F.col("pixels")
    return (F.col("label").between(0, 9) & (F.col("height") == 8) & (F.col("width") == 8) & px.isNotNull()
            & (F.size(px) == 64) & F.forall(px, lambda x: x.isNotNull()))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class of the credit, emotion and digit data."""
    credit = applications(spark, data_dir).select(F.lit("credit").alias("task"),
                                                  F.col("creditworthy").cast("string").alias("c"))
    clips = read_table(spark, data_dir, "speech_clips").select(F.lit("emotion").alias("task"),
                                                               canonical_emotion("emotion").alias("c"))
    images = read_table(spark, data_dir, "digit_images").select(
        F.lit("digits").alias("task"), F.when(F.col("label").between(0, 9), F.col("label").cast("string")).alias("c"))
    out = PR.class_balance(credit.unionByName(clips).unionByName(images), "c", ["task"])
    return out.select("task", "class", "n", "share")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, feature width and number of classes of each task's clean labelled data."""
    credit = applications(spark, data_dir).where(F.col("creditworthy").isNotNull()).select(
        F.lit("credit").alias("task"), F.lit(16).alias("feature_width"), F.col("creditworthy").cast("string").alias("c"))
    clips = read_table(spark, data_dir, "speech_clips").where(valid_clip()).select(
        F.lit("emotion").alias("task"), F.lit(13200).alias("feature_width"), canonical_emotion("emotion").alias("c"))
    images = read_table(spark, data_dir, "digit_images").where(labelled_image()).select(
        F.lit("digits").alias("task"), F.lit(64).alias("feature_width"), F.col("label").cast("string").alias("c"))
    rows = credit.unionByName(clips).unionByName(images)
    return rows.groupBy("task", "feature_width").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("c").cast("int").alias("n_classes")
    ).select("task", "n_rows", "feature_width", "n_classes")


def income_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of income in 40 bins, empty bins included."""
    return PR.histogram(applications(spark, data_dir), "income", bins).select("bin", "lower", "upper", "n")


def score_histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of credit score in 30 bins per class, each over its own range."""
    rows = applications(spark, data_dir).where(F.col("creditworthy").isNotNull())
    return PR.histogram(rows, "credit_score", bins, ["creditworthy"]).select("creditworthy", "bin", "lower", "upper", "n")


def _clamped_dti(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = applications(spark, data_dir).where(
        F.col("creditworthy").isNotNull() & F.col("income").isNotNull() & F.col("total_debt").isNotNull())
    return rows.select("creditworthy", clamp(ratio("total_debt", F.col("income") + 1), 0.0, 5.0).alias("v"))


BOX_COLUMNS = ["creditworthy", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]


def debt_to_income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of the clamped debt-to-income ratio per class."""
    return PR.box_stats(_clamped_dti(spark, data_dir), "v", ["creditworthy"]).select(*BOX_COLUMNS)


def approximate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per class with approximate quartiles for very large tables."""
    return PR.box_stats(_clamped_dti(spark, data_dir), "v", ["creditworthy"], approximate=True).select(*BOX_COLUMNS)


def late_payments_crosstab(spark: SparkSession, data_dir: str, max_row: int = 8) -> DataFrame:
    """Applications by number of late payments (up to 8) and class."""
    rows = applications(spark, data_dir).where(
        F.col("creditworthy").isNotNull() & F.col("num_late_payments").isNotNull()
        & (F.col("num_late_payments") <= max_row))
    return rows.groupBy("num_late_payments").agg(
        F.sum(F.when(F.col("creditworthy") == 0, 1).otherwise(0)).cast("long").alias("not_creditworthy"),
        F.sum(F.when(F.col("creditworthy") == 1, 1).otherwise(0)).cast("long").alias("creditworthy"))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the first eight numeric inputs."""
    return PR.pearson_matrix(applications(spark, data_dir), CORRELATION_COLUMNS)


def broker_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of labelled applications per broker, direct applications as one group."""
    rows = applications(spark, data_dir).where(F.col("creditworthy").isNotNull())
    out = rows.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("creditworthy") == 1, 1).otherwise(0)).cast("long").alias("n_creditworthy"))
    return out.withColumn("share_creditworthy", F.col("n_creditworthy") / F.col("n"))


def application_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column nulls and distinct values of the applications, and repeated deliveries."""
    raw = read_table(spark, data_dir, "credit_applications")
    apps = applications(spark, data_dir)
    comp = PR.completeness(apps, nan_as_null=("credit_utilisation",))
    sizes = raw.agg(F.count(F.lit(1)).alias("_delivered"), F.count_distinct("application_id").alias("n_rows"))
    out = comp.crossJoin(F.broadcast(sizes))
    return out.orderBy("pos").select(
        "column_name", "n_rows", "n_null", "n_distinct",
        (F.col("_delivered") - F.col("n_rows")).alias("repeated_deliveries"))


DISTINCT_APPS_SQL = "WITH apps AS (SELECT DISTINCT ON (application_id) * FROM credit_applications)\n"
_EMO = ("CASE WHEN lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g')) IN "
        "('angry','calm','disgust','fearful','happy','neutral','sad','surprised') "
        "THEN lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g')) END")

CLASS_BALANCE_SQL = DISTINCT_APPS_SQL + f"""
, r AS (SELECT 'credit' AS task, creditworthy::VARCHAR AS class FROM apps
        UNION ALL SELECT 'emotion', {_EMO} FROM speech_clips
        UNION ALL SELECT 'digits', CASE WHEN label BETWEEN 0 AND 9 THEN label::VARCHAR END FROM digit_images)
SELECT task, class, count(*) AS n, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY task) AS share
FROM r WHERE class IS NOT NULL GROUP BY task, class"""

DATASET_SUMMARY_SQL = DISTINCT_APPS_SQL + f"""
, r AS (SELECT 'credit' AS task, 16 AS feature_width, creditworthy::VARCHAR AS c FROM apps WHERE creditworthy IS NOT NULL
        UNION ALL SELECT 'emotion', 13200, {_EMO} FROM speech_clips
          WHERE features IS NOT NULL AND n_coeffs = 132 AND n_frames = 100 AND len(features) = 13200
            AND NOT list_bool_or([isnan(x) FOR x IN features]) AND {_EMO} IS NOT NULL
        UNION ALL SELECT 'digits', 64, label::VARCHAR FROM digit_images
          WHERE label BETWEEN 0 AND 9 AND height = 8 AND width = 8 AND len(pixels) = 64
            AND list_count(pixels) = 64)
SELECT task, count(*) AS n_rows, any_value(feature_width) AS feature_width, count(DISTINCT c)::INT AS n_classes
FROM r GROUP BY task"""


def _hist_sql(value: str, bins: int, by: str | None, where: str) -> str:
    g = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    on = f"USING ({by})" if by else "ON TRUE"
    return DISTINCT_APPS_SQL + f"""
, v AS (SELECT {g}{value}::DOUBLE AS x FROM apps WHERE {value} IS NOT NULL {where})
, r0 AS (SELECT {g}min(x) AS lo0, max(x) AS hi0 FROM v {"GROUP BY " + by if by else ""})
, r AS (SELECT {g}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0)
, rw AS (SELECT *, (hi - lo) / {bins}.0 AS w FROM r)
, b AS (SELECT {g}x, lo, w, floor((x - lo) / w) AS b0 FROM v JOIN rw {on})
, bb AS (SELECT {g}greatest(0, least({bins - 1}, CASE WHEN x < lo + b0 * w THEN b0 - 1
                                              WHEN x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END))::INT AS bin
         FROM b)
, c AS (SELECT {g}bin, count(*) AS n FROM bb GROUP BY ALL)
, spine AS (SELECT {g}lo, w, unnest(range({bins}))::INT AS bin FROM rw)
SELECT {g}bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, coalesce(n, 0) AS n
FROM spine LEFT JOIN c USING ({g}bin)"""


INCOME_HISTOGRAM_SQL = _hist_sql("income", 40, None, "")
SCORE_HISTOGRAM_BY_CLASS_SQL = _hist_sql("credit_score", 30, "creditworthy", "AND creditworthy IS NOT NULL")

DEBT_TO_INCOME_BOX_STATS_SQL = DISTINCT_APPS_SQL + """
, v AS (SELECT creditworthy, greatest(0.0, least(5.0, total_debt::DOUBLE / (income + 1))) AS v FROM apps
        WHERE creditworthy IS NOT NULL AND income IS NOT NULL AND total_debt IS NOT NULL)
, q AS (SELECT creditworthy, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM v GROUP BY creditworthy)
SELECT q.creditworthy, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (creditworthy) GROUP BY q.creditworthy"""

LATE_PAYMENTS_CROSSTAB_SQL = DISTINCT_APPS_SQL + """
SELECT num_late_payments, count(*) FILTER (WHERE creditworthy = 0) AS not_creditworthy,
       count(*) FILTER (WHERE creditworthy = 1) AS creditworthy
FROM apps WHERE creditworthy IS NOT NULL AND num_late_payments IS NOT NULL AND num_late_payments <= 8
GROUP BY num_late_payments"""

_pairs = []
for _a in CORRELATION_COLUMNS:
    for _b in CORRELATION_COLUMNS:
        _pairs.append(f"""SELECT '{_a}' AS col_a, '{_b}' AS col_b,
  CASE WHEN stddev_pop({_a}::DOUBLE) FILTER (WHERE {_b} IS NOT NULL) > 0
        AND stddev_pop({_b}::DOUBLE) FILTER (WHERE {_a} IS NOT NULL) > 0
       THEN greatest(-1.0, least(1.0, covar_pop({_a}::DOUBLE, {_b}::DOUBLE) /
            (stddev_pop({_a}::DOUBLE) FILTER (WHERE {_b} IS NOT NULL) *
             stddev_pop({_b}::DOUBLE) FILTER (WHERE {_a} IS NOT NULL)))) END AS r FROM apps""")
FEATURE_CORRELATION_MATRIX_SQL = DISTINCT_APPS_SQL + "\nUNION ALL\n".join(_pairs)

BROKER_CLASS_BALANCE_SQL = DISTINCT_APPS_SQL + """
SELECT broker_id, count(*) AS n, count(*) FILTER (WHERE creditworthy = 1) AS n_creditworthy,
       (count(*) FILTER (WHERE creditworthy = 1))::DOUBLE / count(*) AS share_creditworthy
FROM apps WHERE creditworthy IS NOT NULL GROUP BY broker_id"""
