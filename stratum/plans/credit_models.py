"""Credit model jobs: neighbours and oversampling, the five MLlib models,
comparison, importances, persistence, batch scoring and the whole workflow.

Rows are distinct applications (one per application_id). Splits are exact
stratified 80/20 splits from a seed; inputs are standardised with training
statistics (population spread, a zero spread read as 1).
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import features as FE
from stratum.operators import metrics as M
from stratum.operators import models as MD
from stratum.operators.neighbours import knn_within_class, smote
from stratum.operators.sampling import stratified_split
from stratum.plans.evaluation import pick_best
from stratum.sources.storage import last_run, read_text, remember_run, run_dir, saved, write_csv, write_text
from stratum.sources.tables import CREDIT_INPUTS, CREDIT_NUMERIC, applications, read_table

SEED = 42


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applications with a label and all 13 numeric inputs."""
    rows = FE.complete_rows(applications(spark, data_dir), CREDIT_NUMERIC + ["creditworthy"])
    return rows.withColumn("label", F.col("creditworthy").cast("double"))


def knn_job(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Five nearest same-class applications by unscaled Euclidean distance, exactly or approximately."""
    rows = labelled_rows(spark, data_dir).select("application_id", "creditworthy",
                                                 FE.feature_array(CREDIT_NUMERIC).alias("features"))
    out = knn_within_class(rows, "application_id", "creditworthy", "features", len(CREDIT_NUMERIC), 5, exact=exact)
    return out.select("application_id", "rank", "creditworthy", "neighbour_id", "distance")


def knn_within_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest same-class applications of every labelled application."""
    return knn_job(spark, data_dir, exact=True)


def approximate_knn_within_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest same-class applications (in the nearest cells only)."""
    return knn_job(spark, data_dir, exact=False)


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled applications plus SMOTE rows raising every smaller class to the largest class's count."""
    rows = labelled_rows(spark, data_dir).select("application_id", "creditworthy",
                                                 FE.feature_array(CREDIT_NUMERIC).alias("features"))
    return smote(rows, "application_id", "creditworthy", "features", len(CREDIT_NUMERIC), 5, seed)


MODEL_COLUMNS = ["application_id", "creditworthy", "label"]  # and the features


def split_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """80/20 stratified split, written to the shared folder so every model reads the same rows.
    The rows are written before the split as well, which reads them several times."""
    rows = saved(rows, "model-rows")
    return saved(stratified_split(rows, "creditworthy", "application_id", 0.2, seed), "model-parts")


def _train_test(spark: SparkSession, data_dir: str, seed: int = SEED):
    split = split_rows(labelled_rows(spark, data_dir).select(*MODEL_COLUMNS, *CREDIT_NUMERIC), seed)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    return train, test, FE.fit_scaler(train, CREDIT_NUMERIC)


def catalog_spec(spark: SparkSession, data_dir: str, name: str) -> MD.ModelSpec:
    """Settings of a credit model as the catalog declares them, or its usual ones."""
    specs = {s.name: s for s in MD.specs_from_catalog(read_table(spark, data_dir, "model_catalog"))}
    return specs.get(name) or next(s for s in MD.default_specs() if s.name == name)


def train_and_score(spark: SparkSession, data_dir: str, name: str, seed: int = SEED) -> DataFrame:
    """Fit one catalog credit model on the scaled training part and score the test part."""
    train, test, scaler = _train_test(spark, data_dir, seed)
    model = MD.fit_pipeline(train, CREDIT_NUMERIC, catalog_spec(spark, data_dir, name), scaler)
    return MD.positive_score(model, test).select("application_id", "creditworthy", "score", "predicted")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised logistic regression (C = 1) on standardised inputs; test-part scores."""
    return train_and_score(spark, data_dir, "logistic")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-8 Gini tree; test-part scores are leaf class-1 shares."""
    return train_and_score(spark, data_dir, "tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 bootstrapped Gini trees of depth 10 with square-root feature sampling; test-part scores."""
    return train_and_score(spark, data_dir, "forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, 150 rounds of depth 5 at rate 0.05; test-part scores."""
    return train_and_score(spark, data_dir, "boosted")


def train_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The larger boosted preset, 200 rounds of depth 6 at rate 0.05; test-part scores."""
    return train_and_score(spark, data_dir, "boosted_deep")


MODEL_ORDER = ["logistic", "tree", "forest", "boosted", "boosted_deep"]


def compare_models(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every credit model fitted on the same scaled training rows, scored on the same test rows."""
    train, test, scaler = _train_test(spark, data_dir, seed)
    models = MD.fit_pipelines(train, CREDIT_NUMERIC, [catalog_spec(spark, data_dir, n) for n in MODEL_ORDER], scaler)
    out = None
    for name in MODEL_ORDER:
        model = models[name]
        scored = MD.positive_score(model, test).select(F.lit(name).alias("model"), "application_id", "creditworthy",
                                                       "score", "predicted")
        out = scored if out is None else out.unionByName(scored)
    return out


def usable_feature_rows(spark: SparkSession, data_dir: str, labelled: bool = True) -> tuple[DataFrame, dict]:
    """Distinct usable applications with the 21 model features (numeric inputs, ratios, ranks)."""
    dictionary = FE.category_dictionary(read_table(spark, data_dir, "category_ranks"))
    apps = applications(spark, data_dir)
    rows = apps.where(FE.usable_applications(apps, dictionary))
    if labelled:
        rows = rows.where(F.col("creditworthy").isNotNull()).withColumn("label", F.col("creditworthy").cast("double"))
    feats = SQLTransformer(statement=FE.feature_sql(dictionary)).transform(rows)
    return feats, dictionary


def top_feature_importances(spark: SparkSession, data_dir: str, k: int = 15, seed: int = SEED) -> DataFrame:
    """The fifteen largest impurity importances of each tree-based credit model, by feature name."""
    rows, _ = usable_feature_rows(spark, data_dir)
    split = split_rows(rows.select(*MODEL_COLUMNS, *FE.CREDIT_FEATURES), seed)
    train = split.where(F.col("split") == "train")
    scaler = FE.fit_scaler(train, FE.CREDIT_FEATURES)
    names = [n for n in MODEL_ORDER if n != "logistic"]
    models = MD.fit_pipelines(train, FE.CREDIT_FEATURES, [catalog_spec(spark, data_dir, n) for n in names], scaler)
    out = []
    for name in names:
        model = models[name]
        ranked = sorted(MD.feature_importances(model, FE.CREDIT_FEATURES), key=lambda t: (-t[1], t[0]))[:k]
        out += [(name, i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(out, "model string, rank int, feature string, importance double")


def model_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a logistic model and compare both models' scores on every training row."""
    rows = labelled_rows(spark, data_dir)
    model = MD.fit_pipeline(rows, CREDIT_NUMERIC, catalog_spec(spark, data_dir, "logistic"))
    path = os.path.join(run_dir(spark, "model_save_and_reload"), "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    saved = MD.positive_score(model, rows).select("application_id", F.col("score").alias("score_saved"))
    again = MD.positive_score(loaded, rows).select("application_id", F.col("score").alias("score_loaded"))
    out = saved.join(again, "application_id")
    return out.withColumn("same", F.col("score_saved") == F.col("score_loaded"))


def _report_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    aligned = scored.select(*by, F.col("creditworthy").cast("int").alias("label"), "predicted", "score")
    counts = M.confusion_counts(aligned, by)
    acc = M.accuracy(counts, by).select(*by, "accuracy")
    binary = M.binary_metrics(counts, by).select(*by, "precision", "recall", "f1")
    auc = M.roc_auc(aligned, by).select(*by, "roc_auc")
    return acc.join(binary, by).join(auc, by, "left")


def credit_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Clean, derive features, split, oversample the smaller class of the
    training part, scale, fit the five models, report and pick the winner.

    Writes, under ``out_dir``: the cleaned dataset (CSV), the leaderboard (CSV,
    rounded to 4 places), the winner's per-class report and 15 largest
    importances, and the fitted winner (a model that scores raw applications).
    """
    out_dir = out_dir or run_dir(spark, "credit_scoring_job")
    rows, dictionary = usable_feature_rows(spark, data_dir)
    rows = rows.checkpoint()
    canonical = {a: FE.canonical_category(dictionary, a) for a in FE.RANK_COLUMNS}
    write_csv(rows.withColumns(canonical).select("application_id", *CREDIT_INPUTS, "creditworthy"),
              os.path.join(out_dir, "dataset"))
    split = split_rows(rows.select(*MODEL_COLUMNS, *FE.CREDIT_FEATURES), seed)
    train = split.where(F.col("split") == "train").select(
        "application_id", "creditworthy", FE.feature_array(FE.CREDIT_FEATURES).alias("f"))
    test = split.where(F.col("split") == "test")
    balanced = smote(train, "application_id", "creditworthy", "f", len(FE.CREDIT_FEATURES), 5, seed)
    balanced = balanced.select(F.col("row_id").alias("application_id"), "creditworthy",
                               F.col("creditworthy").cast("double").alias("label"),
                               *[F.get(F.col("f"), i).alias(c) for i, c in enumerate(FE.CREDIT_FEATURES)]).checkpoint()
    scaler = FE.fit_scaler(balanced, FE.CREDIT_FEATURES)
    models = MD.fit_pipelines(balanced, FE.CREDIT_FEATURES, [catalog_spec(spark, data_dir, n) for n in MODEL_ORDER],
                              scaler)
    scored = None
    for name in MODEL_ORDER:
        s = MD.positive_score(models[name], test).select(
            F.lit(name).alias("model"), "application_id", "creditworthy", "score", "predicted")
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.checkpoint()
    board = _report_metrics(scored, ["model"]).withColumn("task", F.lit("credit"))
    catalog = read_table(spark, data_dir, "model_catalog").where(F.col("task") == "credit")
    board = board.join(catalog.select(F.col("model_name").alias("model"), "declared_order"), "model", "left")
    winner = pick_best(board, name="model").select("model").first()["model"]
    board = board.withColumn("is_winner", F.col("model") == F.lit(winner)).checkpoint()
    rounded = board.select("model", *[F.bround(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1",
                                                                         "roc_auc")])
    write_csv(rounded, os.path.join(out_dir, "leaderboard"), single_file=True)
    win_scored = scored.where(F.col("model") == winner).select(
        F.lit(winner).alias("model_name"), F.col("creditworthy").cast("int").alias("label"), "predicted")
    stats = M.class_stats(M.confusion_counts(win_scored, ["model_name"]), ["model_name"])
    M.classification_report(stats, ["model_name"]).drop("_order").write.parquet(os.path.join(out_dir, "winner_report"))
    imp = sorted(MD.feature_importances(models[winner], FE.CREDIT_FEATURES), key=lambda t: (-t[1], t[0]))[:15]
    spark.createDataFrame([(winner, i + 1, f, v) for i, (f, v) in enumerate(imp)] or [],
                          "model string, rank int, feature string, importance double").write.parquet(
        os.path.join(out_dir, "winner_importances"))
    scoring_model = PipelineModel(stages=[SQLTransformer(statement=FE.feature_sql(dictionary)), *models[winner].stages])
    scoring_model.write().save(os.path.join(out_dir, "winner_model"))
    write_text(spark, os.path.join(out_dir, "winner_name"), winner)
    remember_run(spark, "credit_scoring_job", data_dir, out_dir)
    return board.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "is_winner")


def load_scoring_model(spark: SparkSession, path: str) -> tuple[str, PipelineModel]:
    """The saved winner under a workflow output folder: its name and model."""
    name = read_text(spark, os.path.join(path, "winner_name")).strip()
    return name, PipelineModel.load(os.path.join(path, "winner_model"))


def saved_winner(spark: SparkSession, data_dir: str) -> str:
    """Output folder of a credit workflow run for ``data_dir`` holding the saved
    winner; the workflow runs to produce it when none is saved yet."""
    found = last_run(spark, "credit_scoring_job", data_dir)
    if found is None:
        credit_scoring_job(spark, data_dir, found := run_dir(spark, "credit_scoring_job"))
    return found


def score_applications(model_name: str, model: PipelineModel, apps: DataFrame) -> DataFrame:
    """Class, class-1 probability and probability pair of applications under a fitted model."""
    scored = MD.positive_score(model, apps)
    return scored.select("application_id", F.lit(model_name).alias("model"), "predicted", "score",
                         F.array(F.lit(1.0) - F.col("score"), F.col("score")).alias("probabilities"))


def rejection_reason(dictionary) -> F.Column:
    """Why an application cannot be scored: the first missing input, unmatched category or zero duration."""
    checks = [(f"missing_{c}", F.col(c).isNull()) for c in CREDIT_INPUTS]
    checks += [(f"unmatched_{a}", FE.category_rank(dictionary, a).isNull()) for a in FE.RANK_COLUMNS]
    checks += [("zero_duration", F.col("loan_duration_months") <= 0)]
    out = None
    for name, cond in checks:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def batch_scoring_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Score every usable application with the saved winner (``model_path`` is
    a credit workflow output folder); write the predictions table and the
    rejected rows with their reason."""
    model_path = model_path or saved_winner(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "batch_scoring_job")
    name, model = load_scoring_model(spark, model_path)
    dictionary = FE.category_dictionary(read_table(spark, data_dir, "category_ranks"))
    apps = applications(spark, data_dir).withColumn("reason", rejection_reason(dictionary))
    apps = apps.persist()
    scored = score_applications(name, model, apps.where(F.col("reason").isNull()))
    scored.write.parquet(os.path.join(out_dir, "predictions"))
    apps.where(F.col("reason").isNotNull()).select("application_id", "reason").write.parquet(
        os.path.join(out_dir, "rejected"))
    apps.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


def leaderboard_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each credit model's metrics on its current predictions, rounded half-to-even
    to 4 places, written as one CSV file with the model first."""
    from stratum.plans.evaluation import aligned_predictions
    aligned = aligned_predictions(spark, data_dir, ("credit",)).withColumnRenamed("model_name", "model")
    counts = M.confusion_counts(aligned, ["model"])
    acc = M.accuracy(counts, ["model"]).select("model", "accuracy")
    binary = M.binary_metrics(counts, ["model"]).select("model", "precision", "recall", "f1")
    auc = M.roc_auc(aligned, ["model"]).select("model", "roc_auc")
    board = acc.join(binary, "model").join(auc, "model", "left")
    board = board.select("model", *[F.bround(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1",
                                                                       "roc_auc")])
    path = os.path.join(out_dir or run_dir(spark, "leaderboard_export"), "leaderboard")
    write_csv(board, path, single_file=True)
    schema = "model string, accuracy double, precision double, recall double, f1 double, roc_auc double"
    return spark.read.schema(schema).option("header", True).csv(path)


def credit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applications with canonical categories and a validity flag."""
    dictionary = FE.category_dictionary(read_table(spark, data_dir, "category_ranks"))
    apps = applications(spark, data_dir)
    apps = apps.withColumns({a: FE.canonical_category(dictionary, a) for a in FE.RANK_COLUMNS})
    valid = F.col("creditworthy").isNotNull() & (F.col("loan_duration_months") > 0) \
        & F.col("credit_utilisation").between(0, 1) & F.col("age").between(18, 100)
    for c in CREDIT_INPUTS:
        valid = valid & F.col(c).isNotNull()
    return apps.select("application_id", *CREDIT_INPUTS, "creditworthy", F.coalesce(valid, F.lit(False)).alias("valid"))


def credit_dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned dataset as CSV with a header and read it back."""
    path = os.path.join(out_dir or run_dir(spark, "credit_dataset_export"), "dataset")
    data = credit_dataset(spark, data_dir)
    write_csv(data, path)
    return spark.read.schema(data.schema).option("header", True).csv(path)
