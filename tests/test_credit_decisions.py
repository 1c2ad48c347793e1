import datetime

import numpy as np
import pytest
from stratum.operators.sampling import stratified_folds
from stratum.sources.tables import CREDIT_NUMERIC, read_table
from tests.sqlcheck import duck

ROWS = f"""SELECT DISTINCT ON (application_id) * FROM credit_applications
           WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in CREDIT_NUMERIC)}"""


@pytest.fixture(scope="module")
def rows(sf001):
    return duck(sf001, ROWS)


def test_folds_are_balanced_and_do_not_depend_on_partitions(spark):
    rows = spark.range(1003).selectExpr("id", "CASE WHEN id % 7 = 0 THEN 1 WHEN id % 5 = 0 THEN NULL ELSE 0 END AS label")
    folds = stratified_folds(rows.repartition(9), "label", "id", 5, 1).toPandas()
    again = stratified_folds(rows, "label", "id", 5, 1).toPandas()
    assert folds.set_index("id")["fold"].sort_index().equals(again.set_index("id")["fold"].sort_index())
    for part in (folds, *(g for _, g in folds.groupby("label", dropna=False))):
        sizes = part["fold"].value_counts().reindex(range(1, 6), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    assert stratified_folds(rows, "label", "id", 5, 2).toPandas().set_index("id")["fold"].sort_index().ne(
        folds.set_index("id")["fold"].sort_index()).any()


def test_ties_among_reasons_keep_the_order_of_the_inputs(spark):
    from stratum.operators import features as FE
    scaler = FE.Scaler(dict.fromkeys("abcdef", 0.0), dict.fromkeys("abcdef", 1.0))
    df = spark.createDataFrame([(1, -1, -1, -2, 0, -1, -1)], "id int, a int, b int, c int, d int, e int, f int")
    row = FE.explain_linear(df, scaler, dict.fromkeys("abcdef", 1.0), 0.5, 4).first()
    assert row["reasons"] == ["c", "a", "b", "e"] and row["margin"] == -5.5
