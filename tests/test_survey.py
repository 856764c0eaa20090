"""Survey jobs against DuckDB, plus worked examples."""

from __future__ import annotations

import os

import pytest

from sensorframe.plans import survey as jobs
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (jobs.survey_ingest_job, jobs.SURVEY_INGEST_SQL),
    (jobs.survey_model_inputs_job, jobs.SURVEY_MODEL_INPUTS_SQL),
    (jobs.survey_median_impute_job, jobs.SURVEY_MEDIAN_IMPUTE_SQL),
    (jobs.stage_share_normalize_job, jobs.STAGE_SHARE_NORMALIZE_SQL),
    (jobs.survey_outcome_means_job, jobs.SURVEY_OUTCOME_MEANS_SQL),
    (jobs.distinct_profile_job, jobs.DISTINCT_PROFILE_SQL),
    (jobs.describe_columns_job, jobs.DESCRIBE_COLUMNS_SQL),
    (jobs.top_correlates_job, jobs.TOP_CORRELATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare_with_sql(job(spark, folder), sql, folder)


def test_stage_share_example(spark):
    df = spark.createDataFrame([(1, 40.0, 80.0), (2, 20.0, 20.0)], "id bigint, rem_pct double, deep_pct double")
    out = {r.id: r for r in jobs.normalize_shares(df).collect()}
    assert (out[1].rem_pct, out[1].deep_pct, out[1].light_pct) == (32.0, 64.0, 4.0)
    assert out[2].rem_pct + out[2].deep_pct + out[2].light_pct == pytest.approx(100)


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    filled, medians = jobs.median_impute(df, ["x"])
    assert medians["x"] == 3.0
    assert sorted(r.x for r in filled.collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_holdout_is_stable_and_sized(spark):
    folder = data_dir("sf0.1")
    a = {r.id: r.is_test for r in jobs.holdout_split_job(spark, folder).collect()}
    b = {r.id: r.is_test for r in jobs.holdout_split(jobs.survey_table(spark, folder).repartition(7)).select("id", "is_test").collect()}
    c = {r.id: r.is_test for r in jobs.holdout_split(jobs.survey_table(spark, folder), seed=7).select("id", "is_test").collect()}
    assert a == b and a != c
    n = len(a)
    share = sum(a.values()) / n
    assert abs(share - 0.2) <= 3 * (0.2 * 0.8 / n) ** 0.5
