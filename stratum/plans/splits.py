"""Split and sampling jobs: exact stratified splits of applications, clips and
augmented images, reproducible samples, class exemplars and error lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import sampling as SA
from stratum.operators.predictions import current_predictions
from stratum.sources.ingest import valid_clips, valid_digits
from stratum.sources.tables import applications, read_table

DIGIT_VARIANTS = 4


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact stratified 80/20 train/test split of labelled applications."""
    rows = applications(spark, data_dir).where(F.col("creditworthy").isNotNull()).select("application_id", "creditworthy")
    return SA.stratified_split(rows, "creditworthy", "application_id", test, seed)


def three_way_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exact stratified train/validation/test split of valid clips."""
    clips = valid_clips(read_table(spark, data_dir, "speech_clips")).select("clip_id", "label_id")
    return SA.three_way_split(clips, "label_id", "clip_id", 0.20, 0.15, seed).select("clip_id", "label_id", "split")


def grouped_three_way_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split of the four variants of every valid image, decided per image_id."""
    images = valid_digits(read_table(spark, data_dir, "digit_images")).select("image_id", "label")
    variants = images.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(DIGIT_VARIANTS - 1))))
    out = SA.grouped_three_way_split(variants, "image_id", "label", 0.15, 0.12, seed)
    return out.select("image_id", "variant", "label", "split")


def sample_n_rows(spark: SparkSession, data_dir: str, n: int = 16, seed: int = 77) -> DataFrame:
    """Exactly n labelled digit images drawn uniformly without replacement."""
    images = read_table(spark, data_dir, "digit_images").where(F.col("label").isNotNull()).select("image_id", "label")
    return SA.sample_n(images, n, seed, "image_id")


def class_exemplars(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first valid images of each digit class by lowest image_id."""
    images = read_table(spark, data_dir, "digit_images")
    ok = (F.col("label").between(0, 9) & (F.col("height") == 8) & (F.col("width") == 8)
          & (F.size("pixels") == 64) & F.forall("pixels", lambda x: x.isNotNull()))
    out = SA.first_per_class(images.where(ok), "label", "image_id", n)
    return out.select("label", F.col("rank").cast("int"), "image_id", "pixels")


def model_digit_predictions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """A digit model's current predictions joined to the labelled images."""
    log = read_table(spark, data_dir, "prediction_log").where(F.col("model_name") == model)
    cur = current_predictions(log)
    images = read_table(spark, data_dir, "digit_images").where(F.col("label").isNotNull()).select(
        F.col("image_id").alias("record_id"), "label")
    return cur.join(images, "record_id").withColumnRenamed("record_id", "image_id")


def misclassified_rows(spark: SparkSession, data_dir: str, model: str = "digit_conv_deep", n: int = 20) -> DataFrame:
    """The first twenty images a digit model gets wrong, with its confidence."""
    wrong = model_digit_predictions(spark, data_dir, model).where(F.col("predicted") != F.col("label"))
    first = wrong.orderBy("image_id").limit(n)
    # ``first`` holds at most n rows, so numbering them in one task is cheap.
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("image_id")).cast("int"))
    return ranked.select("image_id", "rank", "label", "predicted", F.array_max("probabilities").alias("confidence"))


def spot_check(spark: SparkSession, data_dir: str, model: str = "digit_conv_deep", n: int = 16,
               seed: int = 77) -> DataFrame:
    """A seeded uniform sample of a digit model's labelled predictions with a right-or-wrong flag."""
    preds = model_digit_predictions(spark, data_dir, model)
    picked = SA.sample_n(preds, n, seed, "image_id", tag="spot_check")
    return picked.select("image_id", "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct"))


def _u_sql(seed: int, tag: str, key: str) -> str:
    return f"((('0x' || substr(md5('{seed}:{tag}:' || {key}::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0"


def _quota_sql(rows: str, label: str, share: float) -> str:
    return f"""(SELECT {label}, n_c, n, t, t * n_c // n AS base, (t * n_c) % n AS rem FROM (
       SELECT {label}, count(*) AS n_c, sum(count(*)) OVER () AS n,
              ceil(round({share} * sum(count(*)) OVER (), 9))::BIGINT AS t FROM {rows} GROUP BY {label}))"""


def _stage_sql(rows: str, label: str, key: str, share: float, seed: int, tag: str) -> str:
    return f"""(SELECT r.*, rk <= quota AS picked FROM (
       SELECT *, row_number() OVER (PARTITION BY {label} ORDER BY {_u_sql(seed, tag, key)}, {key}) AS rk FROM {rows}) r
     JOIN (SELECT {label}, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, {label}) <= t - sum(base) OVER ()
                                  THEN 1 ELSE 0 END AS quota
           FROM {_quota_sql(rows, label, share)}) q USING ({label}))"""


STRATIFIED_SPLIT_SQL = f"""
WITH rows AS (SELECT DISTINCT application_id, creditworthy FROM credit_applications WHERE creditworthy IS NOT NULL)
SELECT application_id, creditworthy, CASE WHEN picked THEN 'test' ELSE 'train' END AS split
FROM {_stage_sql("rows", "creditworthy", "application_id", 0.2, 42, "test")}"""

THREE_WAY_SPLIT_SQL = f"""
WITH c AS (
  SELECT clip_id, list_position(['angry','calm','disgust','fearful','happy','neutral','sad','surprised'],
                                lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g'))) - 1 AS label_id
  FROM speech_clips
  WHERE features IS NOT NULL AND n_coeffs = 132 AND n_frames = 100 AND len(features) = 13200
    AND NOT list_bool_or([isnan(x) FOR x IN features])
    AND lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g'))
        IN ('angry','calm','disgust','fearful','happy','neutral','sad','surprised')
), s1 AS {_stage_sql("c", "label_id", "clip_id", 0.20, 42, "test")}
, rest AS (SELECT clip_id, label_id FROM s1 WHERE NOT picked)
, s2 AS {_stage_sql("rest", "label_id", "clip_id", 0.15, 42, "validation")}
SELECT clip_id, label_id, 'test' AS split FROM s1 WHERE picked
UNION ALL
SELECT clip_id, label_id, CASE WHEN picked THEN 'validation' ELSE 'train' END FROM s2"""
