"""Session-table jobs against DuckDB, plus validation properties."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest

from sensorframe.functions.stats import t_test_two_sided
from sensorframe.operators import validate
from sensorframe.plans import sessions as jobs
from tests.conftest import compare_with_sql, duck

CASES = [
    (jobs.exposure_indices_job, jobs.EXPOSURE_INDICES_SQL),
    (jobs.category_counts_job, jobs.CATEGORY_COUNTS_SQL),
    (jobs.histogram_job, jobs.HISTOGRAM_SQL),
    (jobs.density_estimate_job, jobs.DENSITY_ESTIMATE_SQL),
    (jobs.box_summary_job, jobs.BOX_SUMMARY_SQL),
    (jobs.cohort_compare_job, jobs.COHORT_COMPARE_SQL),
    (jobs.trend_line_job, jobs.TREND_LINE_SQL),
    (jobs.representative_rows_job, jobs.REPRESENTATIVE_ROWS_SQL),
    (jobs.conditional_mean_checks_job, jobs.CONDITIONAL_MEAN_CHECKS_SQL),
    (jobs.group_order_checks_job, jobs.GROUP_ORDER_CHECKS_SQL),
    (jobs.stage_sum_check_job, jobs.STAGE_SUM_CHECK_SQL),
    (jobs.series_json_explode_job, jobs.SERIES_JSON_EXPLODE_SQL),
]


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = folder_of(scale)
    compare_with_sql(job(spark, folder), sql, folder)


def test_series_json_encode(spark):
    folder = folder_of("odd")
    got = {r.session_index: r for r in jobs.series_json_encode_job(spark, folder).collect()}
    exp = duck(folder).execute(jobs.SERIES_JSON_ENCODE_SQL).fetchall()
    assert len(got) == len(exp)
    for key, *arrays in exp:
        row = got[key]
        for name, arr in zip(["ts_temperature", "ts_light", "ts_sound", "ts_humidity"], arrays):
            text = getattr(row, name)
            if arr is None:
                assert text is None
            else:
                assert np.allclose(json.loads(text), arr, atol=1e-9)


def test_exposure_example(spark):
    df = spark.createDataFrame([(1, "high", "young", 0.5, 1000.0, 2, 60, 480)],
                               "session_index bigint, sensitivity string, age_group string, temp_optimal_fraction double, "
                               "light_disruption_score double, light_event_count bigint, sound_above_55db_minutes bigint, "
                               "humidity_out_of_range_minutes bigint")
    r = jobs.exposure_indices(df).collect()[0]
    assert r.arousal_index == pytest.approx(0.882) and r.fragmentation_proxy == pytest.approx(1.008)
    assert (r.age_numeric, r.age_young, r.age_middle, r.age_senior) == (26.0, 1, 0, 0)


def test_correlation_matrix_symmetric(spark):
    out = jobs.correlation_matrix_job(spark, folder_of("odd")).collect()
    r = {(x.a, x.b): x.r for x in out}
    for (a, b), v in r.items():
        assert v == r[(b, a)]
        if a == b:
            assert v is None or v == pytest.approx(1.0)
    con = duck(folder_of("odd"))
    expected = con.execute(jobs.SESSIONS_SQL + "SELECT corr(temp_mean, sleep_efficiency), count(*) FILTER (WHERE temp_mean IS NOT NULL AND sleep_efficiency IS NOT NULL) FROM s").fetchone()
    assert r[("temp_mean", "sleep_efficiency")] == pytest.approx(expected[0])


def test_ks_against_brute_force(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(0, 1, 300), 2)
    b = np.round(rng.normal(0.3, 1.2, 500), 2)
    da = spark.createDataFrame([(float(x),) for x in a], "v double")
    db = spark.createDataFrame([(float(x),) for x in b], "v double")
    row = validate.ks_two_sample(validate.sample_counts(validate.paired("t", da, db)), ["t"]).collect()[0]
    grid = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    assert row.d == pytest.approx(np.max(np.abs(fa - fb)))
    assert 0 <= row.p_value <= 1 and row.passed == (row.p_value > 0.05)
    empty = validate.ks_two_sample(validate.sample_counts(validate.paired("t", da.limit(0), db)), ["t"]).collect()[0]
    assert empty.name == "skipped" and empty.p_value is None


def test_t_p_value_known():
    # t = 2.0 with 10 degrees of freedom: two-sided p = 0.07338803
    assert t_test_two_sided(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert t_test_two_sided(0.0, 5) == pytest.approx(1.0)


def test_deep_awakenings(spark):
    folder = folder_of("sf0.01")
    got = jobs.deep_awakenings_correlation_job(spark, folder).collect()[0]
    r, n = duck(folder).execute(jobs.SESSIONS_SQL + "SELECT corr(deep_pct, awakenings), count(*) FROM s WHERE deep_pct IS NOT NULL AND awakenings IS NOT NULL").fetchone()
    assert got.n == n and got.r == pytest.approx(r)
    t = r * math.sqrt((n - 2) / (1 - r * r))
    assert got.p_value == pytest.approx(t_test_two_sided(t, n - 2))
    assert got.passed == (r < -0.2)


def test_validation_report(spark):
    rows = jobs.dataset_validation_report_job(spark, folder_of("sf0.01")).collect()
    names = [r.name for r in rows]
    assert names[-1] == "score" and len(names) == 11
    evaluated = [r for r in rows[:-1] if r.passed is not None]
    score = rows[-1]
    assert score.n == len(evaluated)
    assert score.actual == pytest.approx(100 * sum(r.passed for r in evaluated) / len(evaluated))


def test_utility_gate(spark):
    r = jobs.utility_gate_job(spark, folder_of("sf0.01")).collect()[0]
    assert r.n_features == 4 and r.limit == pytest.approx(1.2 * r.baseline_rmse)
    assert r.passed == (r.candidate_rmse <= r.limit)
