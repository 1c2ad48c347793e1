import pytest

from stratum.plans import monitoring as mo
from tests.sqlcheck import assert_matches_sql

JOBS = {
    "input_drift_by_month": ["feature", "month"], "applicant_history_features": ["application_id"],
    "approval_rates_by_group": ["model_name", "attribute", "category"], "paired_model_comparison": ["task", "model_a", "model_b"],
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    got, sql = getattr(mo, job)(spark, data_dir), getattr(mo, f"{job.upper()}_SQL")
    if "category" in got.columns:  # tell the group without a category from the one named "None"
        got = got.na.fill("-", ["category"])
        sql = f"SELECT * REPLACE (coalesce(category, '-') AS category) FROM ({sql})"
    assert_matches_sql(got, data_dir, sql, JOBS[job])
