"""Tensor jobs on digit images and speech matrices: ingest validation,
reshaping, enlargement, normalisation, noise, band gains, filters, pooling,
standardisation and sequence summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import arrays as AR
from stratum.functions.random import keyed_uniform
from stratum.operators import tensors as TN
from stratum.sources import ingest as IN
from stratum.sources.storage import run_dir
from stratum.sources.tables import read_table

SPEECH_BANDS = [(0, 4000), (4000, 8000), (8000, 12000), (12000, 13200)]
NOISE_SIGMAS = [0.0, 0.05, 0.08, 0.03]


def _ingest(spark: SparkSession, checked: DataFrame, job: str) -> DataFrame:
    out = run_dir(spark, job)
    valid_path, quarantine_path = IN.write_split(checked, out)
    return spark.read.parquet(valid_path).withColumn("reason", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(quarantine_path))


def speech_clip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate clips, write the clean table and the quarantine, return both."""
    return _ingest(spark, IN.validate_speech(read_table(spark, data_dir, "speech_clips")), "speech_clip_ingest")


def digit_image_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate digit images, write the clean table and the quarantine, return both."""
    return _ingest(spark, IN.validate_digits(read_table(spark, data_dir, "digit_images")), "digit_image_ingest")


def _shaped_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    images = read_table(spark, data_dir, "digit_images")
    return images.where(F.col("pixels").isNotNull() & (F.col("height") == 8) & (F.col("width") == 8)
                        & (F.size("pixels") == 64))


def reshape_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images as 8 × 8 × 1 nested arrays and as flat vectors."""
    images = _shaped_digits(spark, data_dir)
    return images.select("image_id", AR.to_grid("pixels", 8, 8, 1).alias("grid"), F.col("pixels").alias("flat"))


def transpose_speech_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient-by-frame matrices turned into frame-by-coefficient order."""
    clips = read_table(spark, data_dir, "speech_clips").where(
        F.col("features").isNotNull() & (F.col("n_coeffs") == 132)
        & (F.size("features") == F.col("n_coeffs") * F.col("n_frames")))
    return clips.select("clip_id", "n_frames", AR.transpose("features", "n_coeffs", "n_frames").alias("frames"))


def resize_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images enlarged to 28 × 28 by cubic B-spline interpolation with aligned corners."""
    images = IN.readable_digits(read_table(spark, data_dir, "digit_images"))
    return TN.resize_images(images, ["image_id", "label"], "pixels", (8, 8), (28, 28), "pixels28")


def normalize_by_max(df: DataFrame, col: str) -> DataFrame:
    """Divide every element by the largest element of the whole table; a zero
    maximum makes every element null."""
    m = df.agg(F.max(F.array_max(col)).cast("double").alias("data_max"))
    j = df.crossJoin(F.broadcast(m))
    scaled = F.transform(F.col(col), lambda x: F.when(F.col("data_max") != 0, x / F.col("data_max")).cast("float"))
    return j.withColumn(col, scaled)


def normalize_pixels_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels divided by the largest pixel of the whole valid image set."""
    images = _shaped_digits(spark, data_dir).where(~F.exists("pixels", lambda x: x.isNull() | F.isnan(x)))
    return normalize_by_max(images, "pixels").select("image_id", "data_max", "pixels")


def noisy_image_copy(spark: SparkSession, data_dir: str, sigma: float = 0.05, seed: int = 42) -> DataFrame:
    """One keyed Gaussian-noise copy of every valid image, clamped to [0, 1]."""
    images = IN.readable_digits(read_table(spark, data_dir, "digit_images"))
    noisy = TN.add_noise(F.col("pixels"), sigma, seed, "image_id", F.lit(1), scale=1 / 16)
    return images.select("image_id", F.lit(sigma).alias("sigma"), noisy.alias("pixels"))


def augment(df: DataFrame, col: str, key: str, sigmas: list[float], seed: int, scale: float = 1.0) -> DataFrame:
    """The original (variant 0) and one noisy copy per further sigma, in one scan."""
    variants = df.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(sigmas) - 1))))
    sigma = F.get(F.array(*[F.lit(float(s)) for s in sigmas]), F.col("variant"))
    return variants.withColumn(col, TN.add_noise(F.col(col), sigma, seed, key, F.col("variant"), scale=scale))


def augment_noisy_copies(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The clean image and three noisy copies of set noise levels per valid image."""
    images = IN.valid_digits(read_table(spark, data_dir, "digit_images"))
    out = augment(images, "pixels", "image_id", NOISE_SIGMAS, seed, scale=1 / 16)
    return out.select("image_id", F.col("variant").cast("int"), "label", "pixels")


def speech_band_gain(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The first two feature bands of each valid clip scaled by a class gain and a keyed random gain."""
    clips = IN.valid_clips(read_table(spark, data_dir, "speech_clips"))
    clips = clips.withColumns({
        "gain_low": F.lit(1.0) + F.lit(0.1) * F.col("label_id"),
        "gain_delta": F.lit(1.0) + F.lit(0.3) * keyed_uniform(seed, "band_gain", "clip_id"),
    })
    gained = TN.band_gain(F.col("features"), [(0, 4000, F.col("gain_low")), (4000, 8000, F.col("gain_delta"))])
    return clips.select("clip_id", "gain_low", "gain_delta", gained.alias("features"))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each logged probability vector (first maximum) and whether it agrees with the log."""
    log = read_table(spark, data_dir, "prediction_log").where(
        F.col("probabilities").isNotNull() & (F.size("probabilities") > 0)).dropDuplicates(["prediction_id"])
    return log.select("prediction_id", "model_name", "task", AR.argmax("probabilities").alias("argmax_class"),
                      (AR.argmax("probabilities") == F.col("predicted")).alias("agrees"))


def conv_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed bank of two 3 × 3 filters with ReLU over every valid image, channel last."""
    images = IN.readable_digits(read_table(spark, data_dir, "digit_images"))
    return TN.conv_feature_maps(images, ["image_id"], "pixels", (8, 8), "maps", scale=1 / 16)


def pool_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 × 2 max pooling and the global mean of every valid image."""
    images = _shaped_digits(spark, data_dir).where(~F.exists("pixels", lambda x: x.isNull() | F.isnan(x)))
    return images.select("image_id", AR.max_pool2("pixels", 8, 8).alias("pooled"),
                         AR.array_mean("pixels").alias("global_mean"))


def _clean_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    clips = read_table(spark, data_dir, "speech_clips")
    return clips.where(F.col("features").isNotNull() & (F.col("n_coeffs") == 132) & (F.col("n_frames") == 100)
                       & (F.size("features") == 13200) & ~F.exists("features", lambda x: F.isnan(x)))


def channel_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature band of the speech matrices standardised over all valid clips."""
    clips = _clean_matrices(spark, data_dir).select("clip_id", "features")
    return TN.band_standardize(clips, "features", SPEECH_BANDS)


def sequence_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine summary values per coefficient track of every valid clip."""
    clips = _clean_matrices(spark, data_dir).select("clip_id", "features")
    return TN.sequence_features(clips, ["clip_id"], "features", (132, 100), "summary")


_VALID_DIGITS = """(SELECT * FROM digit_images WHERE pixels IS NOT NULL AND height = 8 AND width = 8
  AND len(pixels) = 64 AND label BETWEEN 0 AND 9
  AND NOT list_bool_or([x IS NULL OR isnan(x) OR x < 0 OR x > 16 OR x <> floor(x) FOR x IN pixels]))"""

RESHAPE_DIGIT_IMAGES_SQL = """
SELECT image_id, [[[pixels[8 * i + j + 1]] FOR j IN range(8)] FOR i IN range(8)] AS grid, pixels AS flat
FROM digit_images WHERE pixels IS NOT NULL AND height = 8 AND width = 8 AND len(pixels) = 64"""

TRANSPOSE_SPEECH_MATRIX_SQL = """
SELECT clip_id, n_frames, [features[(k % 132) * n_frames + k // 132 + 1] FOR k IN range(132 * n_frames)] AS frames
FROM speech_clips WHERE features IS NOT NULL AND n_coeffs = 132 AND len(features) = n_coeffs * n_frames"""

NORMALIZE_PIXELS_BY_MAX_SQL = """
WITH v AS (SELECT * FROM digit_images WHERE pixels IS NOT NULL AND height = 8 AND width = 8 AND len(pixels) = 64
           AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN pixels]))
, m AS (SELECT max(list_max(pixels))::DOUBLE AS data_max FROM v)
SELECT image_id, data_max, [CASE WHEN data_max <> 0 THEN (x / data_max)::FLOAT END FOR x IN pixels] AS pixels
FROM v, m"""

ARGMAX_CLASS_SQL = """
SELECT prediction_id, any_value(model_name) AS model_name, any_value(task) AS task,
       (list_position(any_value(probabilities), list_max(any_value(probabilities))) - 1)::INT AS argmax_class,
       any_value(list_position(probabilities, list_max(probabilities)) - 1 = predicted) AS agrees
FROM prediction_log WHERE probabilities IS NOT NULL AND len(probabilities) > 0 GROUP BY prediction_id"""

POOL_DIGIT_IMAGES_SQL = """
SELECT image_id,
       [greatest(pixels[16 * (k // 4) + 2 * (k % 4) + 1], pixels[16 * (k // 4) + 2 * (k % 4) + 2],
                 pixels[16 * (k // 4) + 2 * (k % 4) + 9], pixels[16 * (k // 4) + 2 * (k % 4) + 10])
        FOR k IN range(16)] AS pooled,
       list_avg(pixels)::DOUBLE AS global_mean
FROM digit_images WHERE pixels IS NOT NULL AND height = 8 AND width = 8 AND len(pixels) = 64
  AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN pixels])"""
