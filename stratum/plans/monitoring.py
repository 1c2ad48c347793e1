"""Jobs that watch deployed credit models and their inputs: input drift,
applicants' histories, approval rates between groups, and paired comparisons of
models on the records both have scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.functions.ranking import add_range_buckets, running_sums
from stratum.operators import features as FE
from stratum.operators.predictions import current_predictions
from stratum.plans.evaluation import COUNTS, aligned_predictions, utc_day
from stratum.sources.tables import CREDIT_NUMERIC, applications, read_table

DAY_MICROS = 86_400_000_000
OUTCOME_DAYS = 45  # until an application's outcome is known


def input_drift_by_month(spark: SparkSession, data_dir: str, floor: float = 1e-4) -> DataFrame:
    """Population stability index of each numeric credit input between each UTC
    calendar month of submission and the month before, over the earlier month's
    tenths. Shares are floored at ``floor`` so an empty bin keeps the index finite."""
    apps = applications(spark, data_dir).withColumn("month", F.trunc(utc_day(F.col("submitted_at")), "month"))
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in CREDIT_NUMERIC])
    values = (apps.select("month", F.inline(cells)).where(F.col("value").isNotNull() & ~F.isnan("value"))
              .groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n")))
    by = ["feature", "month"]
    sizes = values.groupBy(*by).agg(F.sum("n").alias("total"))
    ordered = running_sums(add_range_buckets(values, by, "value"), by, [F.col("value").asc()], {"up_to": F.col("n")})
    reached = join_group_values(ordered, sizes, by, F.col("value"))
    cuts = reached.groupBy(*by).agg(F.array(*[
        F.min(F.when(10 * F.col("up_to") >= k * F.col("total"), F.col("value"))) for k in range(1, 10)]).alias("cuts"),
        F.max("total").alias("n_before"))
    cuts = cuts.select("feature", F.add_months("month", 1).alias("month"), "cuts", "n_before")
    below = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    bins = join_group_values(values, cuts, by, F.col("value"), how="inner")
    bins = bins.groupBy(*by, below.alias("bin")).agg(F.sum("n").alias("now"))
    before = join_group_values(values.withColumn("month", F.add_months("month", 1)), cuts, by, F.col("value"), how="inner")
    before = before.groupBy(*by, below.alias("bin")).agg(F.sum("n").alias("then"))
    # One row per feature, month and bin from here on.
    spine = sizes.join(cuts.drop("cuts"), by).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(9))))
    spine = spine.join(bins, [*by, "bin"], "left").join(before, [*by, "bin"], "left")
    p = F.greatest(F.coalesce("now", F.lit(0)) / F.col("total"), F.lit(floor))
    q = F.greatest(F.coalesce("then", F.lit(0)) / F.col("n_before"), F.lit(floor))
    return spine.groupBy(*by).agg(F.max("total").alias("n"), F.max("n_before").alias("n_before"),
                                  F.sum((p - q) * F.log(p / q)).alias("psi"))


def applicant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with its applicant's earlier ones, as known when it was
    submitted: an outcome counts only 45 days after its own submission."""
    at = F.unix_micros("submitted_at")
    person = Window.partitionBy("applicant_id").orderBy(at)
    earlier = person.rangeBetween(Window.unboundedPreceding, -1)
    settled = person.rangeBetween(Window.unboundedPreceding, -OUTCOME_DAYS * DAY_MICROS)
    last = F.max(F.struct(at.alias("at"), "application_id", "loan_amount")).over(earlier)

    def outcomes(value: int):
        return F.coalesce(F.sum((F.col("creditworthy") == value).cast("long")).over(settled), F.lit(0))

    return applications(spark, data_dir).select(
        "application_id", "applicant_id", F.count(F.lit(1)).over(earlier).alias("n_earlier"),
        F.floor((at - last["at"]) / DAY_MICROS).alias("days_since_previous"),
        last["loan_amount"].alias("previous_loan_amount"), outcomes(1).alias("n_repaid"), outcomes(0).alias("n_not_repaid"))


def approval_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate of every credit model for each category of three applicant
    attributes, over all current predictions and over applicants who repaid, and its
    parity with the category approved most."""
    dictionary = FE.category_dictionary(read_table(spark, data_dir, "category_ranks"))
    log = read_table(spark, data_dir, "prediction_log").where(F.col("task") == "credit")
    apps = applications(spark, data_dir).select(F.col("application_id").alias("record_id"), "creditworthy", F.array(*[
        F.struct(F.lit(a).alias("attribute"), FE.canonical_category(dictionary, a).alias("category"))
        for a in FE.RANK_COLUMNS]).alias("groups"))
    rows = current_predictions(log, fields=COUNTS).join(apps, "record_id").select(
        "model_name", (F.col("predicted") == 1).cast("int").alias("approved"), (F.col("creditworthy") == 1).alias("repaid"),
        F.inline("groups"))
    rates = rows.groupBy("model_name", "attribute", "category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("approved").alias("approval_rate"),
        F.count(F.when(F.col("repaid"), 1)).alias("n_repaid"),
        F.avg(F.when(F.col("repaid"), F.col("approved"))).alias("repaid_approval_rate"))
    every = Window.partitionBy("model_name", "attribute")  # one row per category
    best = F.max(F.when(F.col("category").isNotNull(), F.col("approval_rate"))).over(every)
    return rates.withColumn("parity", F.when(best > 0, F.col("approval_rate") / best))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two models of a task on the records both have scored: how often both,
    one or neither is right, and McNemar's statistic for the difference."""
    rows = aligned_predictions(spark, data_dir, fields=COUNTS)
    # A record has one current prediction per model, so these lists are as short as the catalog.
    outcome = F.sort_array(F.collect_list(F.struct("model_name", F.col("correct").cast("boolean").alias("right"))))
    records = rows.groupBy("task", "record_id").agg(outcome.alias("models"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(
        F.slice("models", i + 2, F.size("models")), lambda b: F.struct(
            a["model_name"].alias("model_a"), b["model_name"].alias("model_b"), a["right"].alias("a"), b["right"].alias("b")))))
    a, b = F.col("a"), F.col("b")
    counts = records.select("task", F.inline(pairs)).groupBy("task", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(a & b, 1)).alias("both_right"),
        F.count(F.when(a & ~b, 1)).alias("only_a_right"), F.count(F.when(~a & b, 1)).alias("only_b_right"),
        F.count(F.when(~a & ~b, 1)).alias("both_wrong"))
    lead, apart = F.col("only_a_right") - F.col("only_b_right"), F.col("only_a_right") + F.col("only_b_right")
    return counts.withColumn("statistic", F.when(apart > 0, (lead * lead) / apart))


# SQL that states the same results over views named after the tables.

_APPLICATIONS = "WITH apps AS (SELECT DISTINCT ON (application_id) * FROM credit_applications)"

INPUT_DRIFT_BY_MONTH_SQL = _APPLICATIONS + """
, v AS (
  SELECT feature, date_trunc('month', submitted_at)::DATE AS month, value FROM (
    UNPIVOT (SELECT submitted_at, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in CREDIT_NUMERIC) + """ FROM apps)
    ON """ + ", ".join(CREDIT_NUMERIC) + """ INTO NAME feature VALUE value)
  WHERE NOT isnan(value)),
r AS (SELECT *, row_number() OVER (PARTITION BY feature, month ORDER BY value) AS i,
             count(*) OVER (PARTITION BY feature, month) AS n FROM v),
c AS (SELECT feature, month, k, min(value) AS cut FROM r, range(1, 10) t(k) WHERE 10 * i >= k * n GROUP BY ALL),
b AS (SELECT v.feature, c.month + INTERVAL 1 MONTH AS month, v.month <> c.month AS now, v.value,
             count(*) FILTER (WHERE cut < value) AS bin, row_number() OVER () AS one
      FROM (SELECT *, row_number() OVER () AS id FROM v) v JOIN c ON c.feature = v.feature
        AND c.month IN (v.month, (v.month - INTERVAL 1 MONTH)::DATE)
      GROUP BY v.id, v.feature, v.month, v.value, c.month),
s AS (SELECT feature, month, count(*) FILTER (WHERE now) AS n, count(*) FILTER (WHERE NOT now) AS n_before
      FROM b GROUP BY ALL HAVING count(*) FILTER (WHERE now) > 0),
g AS (SELECT s.*, t.bin, count(*) FILTER (WHERE b.bin = t.bin AND now) AS p, count(*) FILTER (WHERE b.bin = t.bin AND NOT now) AS q
      FROM s JOIN b USING (feature, month), range(0, 10) t(bin) GROUP BY ALL)
SELECT feature, month::DATE AS month, n, n_before,
       sum((greatest(p / n, 0.0001) - greatest(q / n_before, 0.0001))
           * ln(greatest(p / n, 0.0001) / greatest(q / n_before, 0.0001))) AS psi
FROM g GROUP BY ALL"""

APPLICANT_HISTORY_FEATURES_SQL = _APPLICATIONS + """
SELECT a.application_id, any_value(a.applicant_id) AS applicant_id, count(b.application_id) AS n_earlier,
       (epoch_us(any_value(a.submitted_at)) - epoch_us(max(b.submitted_at))) // 86400000000 AS days_since_previous,
       arg_max(struct_pack(x := b.loan_amount), (b.submitted_at, b.application_id)).x AS previous_loan_amount,
       count(*) FILTER (WHERE b.creditworthy = 1 AND b.submitted_at <= a.submitted_at - INTERVAL 45 DAY) AS n_repaid,
       count(*) FILTER (WHERE b.creditworthy = 0 AND b.submitted_at <= a.submitted_at - INTERVAL 45 DAY) AS n_not_repaid
FROM apps a LEFT JOIN apps b ON b.applicant_id = a.applicant_id AND b.submitted_at < a.submitted_at
GROUP BY a.application_id"""

_CURRENT = """
, cur AS (SELECT task, model_name, record_id, arg_max(predicted, (scored_at, prediction_id)) AS predicted
          FROM prediction_log GROUP BY ALL)"""

APPROVAL_RATES_BY_GROUP_SQL = _APPLICATIONS + _CURRENT + """
, k AS (SELECT DISTINCT attribute, category, lower(replace(trim(category), '’', '''')) AS folded FROM category_ranks),
u AS (SELECT application_id, creditworthy, t.attribute, CASE t.attribute WHEN 'education' THEN education
             WHEN 'employment_status' THEN employment_status ELSE marital_status END AS raw
      FROM apps, (VALUES ('education'), ('employment_status'), ('marital_status')) t(attribute)),
r AS (SELECT model_name, u.attribute, k.category, count(*) AS n, avg((predicted = 1)::INT) AS approval_rate,
             count(*) FILTER (WHERE creditworthy = 1) AS n_repaid,
             avg((predicted = 1)::INT) FILTER (WHERE creditworthy = 1) AS repaid_approval_rate
      FROM cur JOIN u ON task = 'credit' AND record_id = application_id
      LEFT JOIN k ON k.attribute = u.attribute
        AND k.folded = lower(replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '’', ''''))
      GROUP BY ALL)
SELECT *, approval_rate / nullif(max(approval_rate) FILTER (WHERE category IS NOT NULL)
                                 OVER (PARTITION BY model_name, attribute), 0) AS parity FROM r"""

PAIRED_MODEL_COMPARISON_SQL = _APPLICATIONS + _CURRENT + """
, truth AS (
  SELECT 'credit' AS task, application_id AS record_id, creditworthy AS label FROM apps
  UNION ALL SELECT 'digits', image_id, label FROM digit_images
  UNION ALL SELECT 'emotion', clip_id, list_position(['angry', 'calm', 'disgust', 'fearful', 'happy', 'neutral', 'sad', 'surprised'],
    lower(regexp_replace(emotion, '^\\s+|\\s+$', '', 'g'))) - 1 FROM speech_clips),
o AS (SELECT task, record_id, model_name, predicted = label AS ok FROM cur JOIN truth USING (task, record_id) WHERE label IS NOT NULL),
p AS (SELECT a.task, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n, count(*) FILTER (WHERE a.ok AND b.ok) AS both_right,
             count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b_right,
             count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
      FROM o a JOIN o b ON a.task = b.task AND a.record_id = b.record_id AND a.model_name < b.model_name GROUP BY ALL)
SELECT *, (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS statistic FROM p"""
