"""Evaluation aggregates over prediction tables.

Every operator takes an aligned prediction table (``label``, ``predicted`` and,
where needed, ``score`` or ``probabilities``) and ``by`` columns, so one job
evaluates every model at once. Counting metrics are all derived from one small
table of (by, label, predicted) counts built with a map-side-combined
aggregate; ranking metrics (ROC curve and AUC) reduce rows to one row per
distinct score and then use range-bucketed running sums, so a dominant model
or group never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.functions.ranking import (BUCKET, DEFAULT_ROWS_PER_BUCKET, add_range_buckets, count_below, join_on_keys, row_numbers,
                                      running_sums)
from stratum.functions.scalar import safe_share

BY = ["model_name", "task"]
LOG_EPS = 1e-7


def confusion_counts(aligned: DataFrame, by: list[str] = BY) -> DataFrame:
    """(by, label, predicted, n) for every pair that occurs."""
    return aligned.groupBy(*by, "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def accuracy(counts: DataFrame, by: list[str] = BY) -> DataFrame:
    """n, n_correct and accuracy per group from confusion counts."""
    out = counts.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).alias("n_correct"),
    )
    return out.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def binary_metrics(counts: DataFrame, by: list[str] = BY, positive: int = 1) -> DataFrame:
    """tp, fp, fn, tn, precision, recall and F1 of the positive class; 0 on a zero denominator."""
    is_pos_label = F.col("label") == F.lit(positive)
    is_pos_pred = F.col("predicted") == F.lit(positive)

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    out = counts.groupBy(*by).agg(
        total(is_pos_label & is_pos_pred).alias("tp"),
        total(~is_pos_label & is_pos_pred).alias("fp"),
        total(is_pos_label & ~is_pos_pred).alias("fn"),
        total(~is_pos_label & ~is_pos_pred).alias("tn"),
    )
    out = out.withColumns({
        "precision": safe_share(F.col("tp"), F.col("tp") + F.col("fp")),
        "recall": safe_share(F.col("tp"), F.col("tp") + F.col("fn")),
    })
    return out.withColumn("f1", f1_of(F.col("precision"), F.col("recall")))


def f1_of(p: Column, r: Column) -> Column:
    return safe_share(F.lit(2.0) * p * r, p + r)


def class_stats(counts: DataFrame, by: list[str] = BY) -> DataFrame:
    """Per (by, cls) over every class seen as truth or prediction: tp, n_true, n_pred, precision, recall, f1."""
    true = counts.groupBy(*by, F.col("label").alias("cls")).agg(F.sum("n").alias("n_true"))
    pred = counts.groupBy(*by, F.col("predicted").alias("cls")).agg(F.sum("n").alias("n_pred"))
    tp = counts.where(F.col("label") == F.col("predicted")).groupBy(*by, F.col("label").alias("cls")).agg(
        F.sum("n").alias("tp"))
    classes = true.select(*by, "cls").unionByName(pred.select(*by, "cls")).distinct()
    keys = by + ["cls"]
    out = join_on_keys(join_on_keys(join_on_keys(classes, true, keys, "left"), pred, keys, "left"), tp, keys, "left")
    out = out.fillna(0, subset=["n_true", "n_pred", "tp"])
    out = out.withColumns({
        "precision": safe_share(F.col("tp"), F.col("n_pred")),
        "recall": safe_share(F.col("tp"), F.col("n_true")),
    })
    return out.withColumn("f1", f1_of(F.col("precision"), F.col("recall")))


def weighted_f1(stats: DataFrame, by: list[str] = BY) -> DataFrame:
    """Support-weighted and plain mean F1 per group from ``class_stats``."""
    return stats.groupBy(*by).agg(
        (F.sum(F.col("f1") * F.col("n_true")) / F.sum("n_true")).alias("weighted_f1"),
        F.avg("f1").alias("macro_f1"),
    )


def confusion_matrix(counts: DataFrame, stats: DataFrame, by: list[str] = BY) -> DataFrame:
    """Dense counts over every class seen for a group, zeros included."""
    classes = stats.select(*by, "cls")
    grid = join_on_keys(classes.withColumnRenamed("cls", "actual"), classes.withColumnRenamed("cls", "predicted"), by)
    cells = counts.select(*by, F.col("label").alias("actual"), "predicted", "n")
    out = join_on_keys(grid, cells, by + ["actual", "predicted"], "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def classification_report(stats: DataFrame, by: list[str] = BY, class_names: Column | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.

    ``class_names`` maps a class code (column ``cls``) to its display name; it
    falls back to the code as text.
    """
    label_text = F.col("cls").cast("string")
    if class_names is not None:
        label_text = F.coalesce(class_names, label_text)
    per_class = stats.select(
        *by, label_text.alias("row_label"), "precision", "recall", "f1",
        F.col("n_true").cast("long").alias("support"), F.col("cls").alias("_order"))
    totals = stats.groupBy(*by).agg(
        F.sum("n_true").cast("long").alias("_rows"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        (F.sum(F.col("precision") * F.col("n_true")) / F.sum("n_true")).alias("_wp"),
        (F.sum(F.col("recall") * F.col("n_true")) / F.sum("n_true")).alias("_wr"),
        (F.sum(F.col("f1") * F.col("n_true")) / F.sum("n_true")).alias("_wf"),
    )
    null = F.lit(None).cast("double")
    summary = [
        totals.select(*by, F.lit("accuracy").alias("row_label"), null.alias("precision"), null.alias("recall"),
                      (F.col("_tp") / F.col("_rows")).alias("f1"), F.col("_rows").alias("support"),
                      F.lit(1_000_001).alias("_order")),
        totals.select(*by, F.lit("macro avg").alias("row_label"), F.col("_mp").alias("precision"),
                      F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), F.col("_rows").alias("support"),
                      F.lit(1_000_002).alias("_order")),
        totals.select(*by, F.lit("weighted avg").alias("row_label"), F.col("_wp").alias("precision"),
                      F.col("_wr").alias("recall"), F.col("_wf").alias("f1"), F.col("_rows").alias("support"),
                      F.lit(1_000_003).alias("_order")),
    ]
    out = per_class
    for s in summary:
        out = out.unionByName(s)
    return out


def per_class_accuracy(stats: DataFrame, by: list[str] = BY) -> DataFrame:
    """Recall of every true class present: n, n_correct, accuracy."""
    return stats.where(F.col("n_true") > 0).select(
        *by, F.col("cls").alias("label"), F.col("n_true").cast("long").alias("n"),
        F.col("tp").cast("long").alias("n_correct"), (F.col("tp") / F.col("n_true")).alias("accuracy"))


def log_loss(aligned: DataFrame, by: list[str] = BY, eps: float = LOG_EPS) -> DataFrame:
    """Mean of -ln(max(p_true, eps)) over rows whose probability vector covers the truth."""
    rows = aligned.where(F.col("probabilities").isNotNull() & (F.size("probabilities") > F.col("label")))
    p = F.greatest(F.get(F.col("probabilities"), F.col("label")), F.lit(eps))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(-F.log(p)).alias("log_loss"))


def score_counts(aligned: DataFrame, by: list[str], positive: int = 1) -> DataFrame:
    """(by, score, pos, neg): positive and negative rows at each distinct non-null score."""
    rows = aligned.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    return rows.groupBy(*by, "score").agg(
        F.sum(F.when(F.col("label") == positive, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("label") != positive, 1).otherwise(0)).cast("long").alias("neg"),
    )


def roc_auc(aligned: DataFrame, by: list[str] = BY, positive: int = 1,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Exact AUC per group: share of positive-negative pairs ordered correctly, ties half.

    Null when a group lacks either class. The running count of negatives below
    each score comes from range-bucketed running sums, exact at any size.
    """
    sc = add_range_buckets(score_counts(aligned, by, positive), by, "score", rows_per_bucket)
    sc = running_sums(sc, by, [F.col("score").asc()], {"neg_le": F.col("neg")})
    pairs = F.col("pos").cast("double") * (F.col("neg_le") - F.col("neg") + F.col("neg") / F.lit(2.0))
    out = sc.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
        F.sum(pairs).alias("_pairs"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(both, F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return out.withColumn("roc_auc", auc).drop("_pairs")


def approximate_roc_auc(aligned: DataFrame, by: list[str] = BY, positive: int = 1) -> DataFrame:
    """AUC per group with an error below 0.0015, from a fixed number of score ranges.

    The ranges are cut at 511 quantiles of the negatives' scores, and a score equal
    to a cut forms a range of its own. So no range with different scores holds more
    than about 1/512 of the negatives, and counting its positive-negative pairs half
    is off by half of that at most. No step sorts a whole group.
    """
    bits = 9
    n_cuts = (1 << bits) - 1
    negatives = aligned.where(F.col("score").isNotNull() & (F.col("label") != positive))
    cuts = negatives.groupBy(*by).agg(F.percentile_approx(
        F.col("score").cast("double"), [(i + 1) / (n_cuts + 1) for i in range(n_cuts)], 10_000).alias("_cuts"))
    sc = join_group_values(score_counts(aligned, by, positive), cuts, by, F.col("score"))
    sc = sc.withColumn("_below", count_below(F.col("_cuts"), F.col("score"), bits))
    at_cut = F.coalesce((F.get("_cuts", F.col("_below")) == F.col("score")).cast("int"), F.lit(0))
    ranges = sc.groupBy(*by, (2 * F.col("_below") + at_cut).alias("_range")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    below = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # at most 1,023 rows a group
    ranges = ranges.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    out = ranges.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("_neg_below") + F.col("neg") / F.lit(2.0))).alias("_pairs"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(both, F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return out.select(*by, "n_pos", "n_neg", auc.alias("roc_auc"))


def roc_curve(aligned: DataFrame, by: list[str] = BY, positive: int = 1, drop_intermediate: bool = True,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """ROC points per group: the origin, then one point per distinct score, descending.

    Groups lacking either class are left out. With ``drop_intermediate`` a point
    between those of the highest and the lowest score is dropped when its (fp, tp)
    step in equals its step out; the kept points are renumbered from 0.
    """
    sc = score_counts(aligned, by, positive)
    totals = sc.groupBy(*by).agg(F.sum("pos").alias("_tot_pos"), F.sum("neg").alias("_tot_neg")).where(
        (F.col("_tot_pos") > 0) & (F.col("_tot_neg") > 0))
    sc = join_on_keys(sc, totals, by)
    sc = add_range_buckets(sc, by, "score", rows_per_bucket, descending=True)
    sc = running_sums(sc, by, [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    if drop_intermediate:
        w = Window.partitionBy(*by, BUCKET).orderBy(F.col("score").desc())
        sc = sc.withColumns({"_nneg": F.lead("neg").over(w), "_npos": F.lead("pos").over(w)})
        heads = sc.groupBy(*by, BUCKET).agg(F.max_by(F.struct("neg", "pos"), F.col("score")).alias("_head"))
        nxt = Window.partitionBy(*by).orderBy(BUCKET)
        heads = heads.select(*by, BUCKET, F.lead("_head").over(nxt).alias("_next_head"))
        sc = join_on_keys(sc, heads, by + [BUCKET])
        nneg = F.coalesce(F.col("_nneg"), F.col("_next_head.neg"))
        npos = F.coalesce(F.col("_npos"), F.col("_next_head.pos"))
        first = (F.col("neg") == F.col("fp")) & (F.col("pos") == F.col("tp"))
        drop = ~first & nneg.isNotNull() & (F.col("neg") == nneg) & (F.col("pos") == npos)
        sc = sc.where(~drop).drop("_nneg", "_npos", "_next_head")
    sc = sc.drop(BUCKET)
    pts = row_numbers(sc, by, "score", [], name="point", descending=True, rows_per_bucket=rows_per_bucket)
    pts = pts.select(*by, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                     (F.col("fp") / F.col("_tot_neg")).alias("fpr"), (F.col("tp") / F.col("_tot_pos")).alias("tpr"))
    origin = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def calibration_bins(aligned: DataFrame, by: list[str] = BY, bins: int = 10, positive: int = 1) -> DataFrame:
    """Reliability table: per group and equal-width score bin of [0, 1], the row
    count, mean score and observed share of the positive class."""
    rows = aligned.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return rows.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == positive).cast("double")).alias("observed_rate"))


def threshold_sweep(aligned: DataFrame, by: list[str] = BY, positive: int = 1) -> DataFrame:
    """Confusion counts and precision, recall and F1 of the positive class when
    rows with score at least t are called positive, for every distinct score t."""
    sc = score_counts(aligned, by, positive)
    totals = sc.groupBy(*by).agg(F.sum("pos").alias("_tot_pos"), F.sum("neg").alias("_tot_neg"))
    sc = join_on_keys(sc, totals, by)
    sc = add_range_buckets(sc, by, "score", descending=True)
    sc = running_sums(sc, by, [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}).drop(BUCKET)
    out = sc.select(*by, F.col("score").alias("threshold"), F.col("tp").cast("long"), F.col("fp").cast("long"),
                    (F.col("_tot_pos") - F.col("tp")).cast("long").alias("fn"),
                    (F.col("_tot_neg") - F.col("fp")).cast("long").alias("tn"))
    out = out.withColumns({"precision": safe_share(F.col("tp"), F.col("tp") + F.col("fp")),
                           "recall": safe_share(F.col("tp"), F.col("tp") + F.col("fn"))})
    return out.withColumn("f1", f1_of(F.col("precision"), F.col("recall")))
