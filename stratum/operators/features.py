"""Credit feature preparation: ratios, ordinal codes, clamps, scaling, the
scorecard and the logistic stand-in label.

All operators are projections or one small aggregate plus a projection, so
they fuse into the scan's whole-stage-codegen span. Whole-table statistics
(maxima, medians, means) are computed once as a one-row aggregate and joined
back as a broadcast of that single row, never with an unpartitioned window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.quantiles import exact_quantiles
from stratum.functions.random import keyed_normal, keyed_uniform
from stratum.functions.scalar import clamp, fold_category, ratio
from stratum.sources.tables import CREDIT_NUMERIC

# Derived affordability ratios: name -> (numerator, denominator expression).
RATIO_NAMES = ["debt_to_income", "expense_to_income", "savings_to_debt", "loan_to_income", "monthly_loan_payment"]
# Ordinal code column of each category attribute.
RANK_COLUMNS = {"education": "education_num", "employment_status": "employment_num",
                "marital_status": "marital_num"}


def ratio_columns() -> dict[str, Column]:
    """The five affordability ratios; the loan payment has no +1 in its divisor."""
    return {
        "debt_to_income": ratio("total_debt", F.col("income") + 1),
        "expense_to_income": ratio("monthly_expenses", F.col("income") / 12 + 1),
        "savings_to_debt": ratio("savings", F.col("total_debt") + 1),
        "loan_to_income": ratio("loan_amount", F.col("income") + 1),
        "monthly_loan_payment": ratio("loan_amount", "loan_duration_months"),
    }


def ratio_features(df: DataFrame) -> DataFrame:
    return df.withColumns(ratio_columns())


def category_dictionary(ranks: DataFrame) -> dict[str, dict[str, tuple[str, int]]]:
    """attribute -> folded category -> (canonical spelling, rank).

    The dictionary is a declared table that does not grow with the data. Its
    entries become literal maps, so that a saved model carries them along.
    """
    rows = ranks.select("attribute", "category", "rank").distinct().collect()
    out: dict[str, dict[str, tuple[str, int]]] = {}
    for r in rows:
        key = r["category"].strip().lower().replace("’", "'")
        out.setdefault(r["attribute"], {})[key] = (r["category"], int(r["rank"]))
    return out


def _lookup(entries: dict[str, tuple[str, int]], col: str, field: int) -> Column:
    if not entries:
        return F.lit(None)
    pairs = []
    for k, v in sorted(entries.items()):
        pairs += [F.lit(k), F.lit(v[field])]
    return F.try_element_at(F.create_map(*pairs), fold_category(col))


def category_rank(dictionary, attribute: str, col: str | None = None) -> Column:
    """Rank of a category value: trimmed, case-folded, ’ read as '; unmatched gives null."""
    return _lookup(dictionary.get(attribute, {}), col or attribute, 1).cast("int")


def canonical_category(dictionary, attribute: str, col: str | None = None) -> Column:
    """Canonical spelling of a category value, null when unmatched."""
    return _lookup(dictionary.get(attribute, {}), col or attribute, 0).cast("string")


def ordinal_encode(df: DataFrame, dictionary, drop: bool = True) -> DataFrame:
    out = df.withColumns({RANK_COLUMNS[a]: category_rank(dictionary, a) for a in RANK_COLUMNS if a in df.columns})
    return out.drop(*RANK_COLUMNS) if drop else out


def clamp_credit_values(df: DataFrame) -> DataFrame:
    """The ranges the scorecard workflow enforces: utilisation in [0, 1], years
    employed in [0, 45], savings at least 0, debt-to-income in [0, 5]."""
    return df.withColumns({
        "credit_utilisation": clamp("credit_utilisation", 0.0, 1.0),
        "employment_years": clamp("employment_years", 0, 45),
        "savings": clamp("savings", 0, None),
        "debt_to_income": clamp(ratio("total_debt", F.col("income") + 1), 0.0, 5.0),
    })


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation of training rows.

    A zero spread is read as 1, so a constant column becomes all zeros.
    """

    means: dict[str, float]
    sds: dict[str, float]

    def columns(self) -> dict[str, Column]:
        return {c: (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.sds[c]) for c in self.means}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())

    def sql(self) -> str:
        """The same projection as a SQL statement over ``__THIS__`` (for ``SQLTransformer``)."""
        others = "*"
        parts = [f"(CAST(`{c}` AS DOUBLE) - ({self.means[c]!r})) / ({self.sds[c]!r}) AS `{c}__z`" for c in self.means]
        return f"SELECT {others}, {', '.join(parts)} FROM __THIS__"


def fit_scaler(train: DataFrame, cols: list[str]) -> Scaler:
    """One aggregate over the training rows; only 2 numbers per column reach the driver."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    means = {c: float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in cols}
    sds = {}
    for c in cols:
        s = row[f"s_{c}"]
        sds[c] = float(s) if s is not None and s > 0 else 1.0
    return Scaler(means, sds)


def feature_array(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def with_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (broadcast of one row)."""
    return df.crossJoin(F.broadcast(stats))


SCORECARD_INPUTS = ["income", "employment_years", "savings", "total_debt", "num_late_payments", "num_defaults",
                    "credit_utilisation", "num_credit_lines"]


def scorecard(df: DataFrame, seed: int = 42, noise_sd: float = 15.0, key: str = "application_id",
              noise_bound: float = 3.9) -> DataFrame:
    """Noisy bureau-style score from the eight scorecard inputs.

    raw = 300·income/max + 100·years/45 + 150·savings/max − 200·debt/max
          − 25·late − 80·defaults − 120·utilisation + 50·lines/14 (maxima over
    the rows given); score = trunc(clamp(2·raw + 500 + e, 300, 850)) with e a
    keyed N(0, sd) draw limited to ±``noise_bound`` sd, so no single score
    strays more than that (plus the cut to an integer) from its noiseless value.
    """
    rows = complete_rows(df, SCORECARD_INPUTS)
    maxima = rows.agg(F.max("income").alias("_mi"), F.max("savings").alias("_ms"), F.max("total_debt").alias("_md"))
    j = with_global_stats(rows, maxima)
    raw = (F.lit(300.0) * ratio("income", "_mi") + F.lit(100.0) * F.col("employment_years") / F.lit(45.0)
           + F.lit(150.0) * ratio("savings", "_ms") - F.lit(200.0) * ratio("total_debt", "_md")
           - F.lit(25.0) * F.col("num_late_payments") - F.lit(80.0) * F.col("num_defaults")
           - F.lit(120.0) * F.col("credit_utilisation") + F.lit(50.0) * F.col("num_credit_lines") / F.lit(14.0))
    j = j.withColumn("raw", raw)
    e = clamp(keyed_normal(seed, "scorecard", key), -noise_bound, noise_bound)
    noisy = F.lit(2.0) * F.col("raw") + F.lit(500.0) + F.lit(noise_sd) * e
    return j.withColumn("score", clamp(noisy, 300.0, 850.0, truncate=True)).drop("_mi", "_ms", "_md")


def logistic_label(df: DataFrame, score: str = "credit_score", width: float = 40.0, seed: int = 42,
                   key: str = "application_id") -> DataFrame:
    """p = sigmoid((score − exact median)/width); label = 1 when a keyed uniform is below p."""
    rows = df.where(F.col(score).isNotNull())
    med = exact_quantiles(rows, score, {"_median": 0.5}).select("_median")
    j = with_global_stats(rows, med)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col(score) - F.col("_median")) / F.lit(width)))
    j = j.withColumn("p", p)
    return j.withColumn("label", (keyed_uniform(seed, "label", key) < F.col("p")).cast("int")).drop("_median")


# Default weights of a fixed linear credit model, per numeric input, and its intercept.
FIXED_WEIGHTS = {
    "age": 0.01, "income": 0.00001, "employment_years": 0.03, "num_credit_lines": 0.02,
    "credit_utilisation": -1.0, "num_late_payments": -0.3, "num_defaults": -0.8, "total_debt": -0.000002,
    "monthly_expenses": -0.00005, "savings": 0.00001, "loan_amount": -0.000005, "loan_duration_months": -0.005,
    "credit_score": 0.02,
}
FIXED_INTERCEPT = -12.0


def score_linear(df: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """Margin, probability, probabilities [1 − p, p] and class of a given linear model."""
    rows = complete_rows(df, list(weights))
    margin = F.lit(float(intercept))
    for c in CREDIT_NUMERIC:
        if c in weights:
            margin = margin + F.lit(float(weights[c])) * F.col(c).cast("double")
    rows = rows.withColumn("margin", margin)
    rows = rows.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    return rows.withColumns({
        "probabilities": F.array(F.lit(1.0) - F.col("score"), F.col("score")),
        "predicted": (F.col("score") > 0.5).cast("int"),
    })


def explain_linear(df: DataFrame, scaler: Scaler, coefficients: dict[str, float], intercept: float, n_reasons: int) -> DataFrame:
    """Decisions of a linear model of scaled inputs, with what each input adds to them.

    ``contributions`` has (value - mean) times weight for each input, in log-odds;
    with ``intercept``, the log-odds at the means, they add up to ``margin``. For rows
    of predicted class 0, ``reasons`` names the ``n_reasons`` lowest negative ones,
    lowest first, ties in the order of the inputs."""
    names = list(coefficients)
    parts = F.array(*[(F.col(c).cast("double") - scaler.means[c]) * (coefficients[c] / scaler.sds[c]) for c in names])
    rows = df.withColumn("contributions", parts)
    rows = rows.withColumn("margin", F.aggregate("contributions", F.lit(float(intercept)), lambda total, x: total + x))
    rows = rows.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    against = F.sort_array(F.filter(F.transform("contributions", lambda x, i: F.struct(x.alias("x"), i.alias("i"))), lambda c: c["x"] < 0))
    named = F.transform(F.slice(against, 1, n_reasons), lambda c: F.get(F.array(*map(F.lit, names)), c["i"]))
    declined = F.col("score") <= 0.5
    return rows.withColumns({"predicted": (~declined).cast("int"),
                             "reasons": F.when(declined, named).otherwise(F.array().cast("array<string>"))})


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fold_sql(col: str) -> str:
    return f"lower(replace(regexp_replace(`{col}`, '^\\\\s+|\\\\s+$', ''), '’', chr(39)))"


def feature_sql(dictionary) -> str:
    """The credit feature projection as SQL over ``__THIS__``: the five ratios and
    the three category ranks, for a ``SQLTransformer`` stage of a saved model."""
    ratios = [
        "try_divide(CAST(total_debt AS DOUBLE), CAST(income + 1 AS DOUBLE)) AS debt_to_income",
        "try_divide(CAST(monthly_expenses AS DOUBLE), income / 12 + 1) AS expense_to_income",
        "try_divide(CAST(savings AS DOUBLE), CAST(total_debt + 1 AS DOUBLE)) AS savings_to_debt",
        "try_divide(CAST(loan_amount AS DOUBLE), CAST(income + 1 AS DOUBLE)) AS loan_to_income",
        "try_divide(CAST(loan_amount AS DOUBLE), CAST(loan_duration_months AS DOUBLE)) AS monthly_loan_payment",
    ]
    ranks = []
    for attribute, out in RANK_COLUMNS.items():
        entries = dictionary.get(attribute, {})
        cases = " ".join(f"WHEN {_sql_text(k)} THEN {v[1]}" for k, v in sorted(entries.items()))
        ranks.append(f"CAST(CASE {_fold_sql(attribute)} {cases} END AS INT) AS {out}" if cases
                     else f"CAST(NULL AS INT) AS {out}")
    return f"SELECT *, {', '.join(ratios + ranks)} FROM __THIS__"


CREDIT_FEATURES = CREDIT_NUMERIC + RATIO_NAMES + list(RANK_COLUMNS.values())


def usable_applications(apps: DataFrame, dictionary) -> Column:
    """All 16 inputs present, every category matched, and a positive loan duration."""
    cond = F.col("loan_duration_months") > 0
    for c in CREDIT_NUMERIC:
        cond = cond & F.col(c).isNotNull()
    for a in RANK_COLUMNS:
        cond = cond & category_rank(dictionary, a).isNotNull()
    return cond
