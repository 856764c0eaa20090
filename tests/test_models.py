"""Outcome models, OLS and metrics: brute-force NumPy checks and model laws."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sensorframe.operators import models, regression
from sensorframe.plans import models as jobs
from sensorframe.plans import survey as survey_jobs


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_linear_fit_matches_numpy(spark):
    folder = folder_of("sf0.01")
    imputed = survey_jobs.survey_median_impute_job(spark, folder).toPandas()
    coef = {r.term: r.coefficient for r in jobs.linear_fit_job(spark, folder).collect()}
    cols = [c for c in jobs.LINEAR_INPUTS if imputed[c].notna().any()]
    x = np.column_stack([np.ones(len(imputed))] + [imputed[c].astype(float) for c in cols])
    y = imputed["sleep_efficiency"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ np.array([coef["intercept"]] + [coef[c] for c in cols])
    assert np.allclose(fitted, x @ beta, atol=1e-8)
    metrics = jobs.regression_metrics_job(spark, folder).collect()[0]
    e = y - x @ beta
    assert metrics.n == len(y)
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean(e ** 2)), rel=1e-6)
    assert metrics.mae == pytest.approx(np.mean(np.abs(e)), rel=1e-6)
    assert metrics.r2 == pytest.approx(1 - np.mean(e ** 2) / np.var(y), rel=1e-6)
    assert metrics.mean_residual == pytest.approx(np.mean(e), abs=1e-9)


def test_ols_collinear(spark):
    rows = [(float(i), 2.0 * i, 3.0 + 0.5 * i) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    coef = regression.ols_fit(df, "y", ["a", "b"])
    pred = [r.p for r in df.select(regression.predict_linear(coef).alias("p")).collect()]
    assert np.allclose(pred, [3.0 + 0.5 * i for i in range(20)], atol=1e-8)


def test_metrics_constant_actual(spark):
    df = spark.createDataFrame([("t", 1.0, 0.5), ("t", 1.0, 1.5), ("t", None, 2.0)],
                               "target string, actual double, predicted double")
    m = regression.regression_metrics(df).collect()[0]
    assert m.n == 2 and m.r2 is None and m.rmse == pytest.approx(0.5)


def test_training_laws_and_baseline(spark):
    folder = folder_of("sf0.01")
    summary = {r.target: r for r in jobs.outcome_model_training_job(spark, folder).collect()}
    assert set(summary) == {"sleep_efficiency", "awakenings", "rem_pct", "deep_pct"}
    for r in summary.values():
        assert r.n_features == 14 and r.cv_rmse >= 0 and r.residual_std >= 0 and r.cv_r2 <= 1
    assert summary["sleep_efficiency"].cv_r2 > 0
    base = {r.target: r for r in jobs.baseline_compare_job(spark, folder).collect()}
    assert base["sleep_efficiency"].model_rmse < base["sleep_efficiency"].baseline_rmse
    for r in base.values():
        assert r.baseline_r2 >= 0 and r.model_r2 >= 0


def test_baseline_is_leave_fold_out_mean(spark):
    folder = folder_of("sf0.01")
    preds = jobs.trained(spark, folder)[2]["rem_pct"].toPandas()
    total_s, total_c = preds.actual.sum(), len(preds)
    rmses = []
    for _, g in preds.groupby("fold"):
        m = (total_s - g.actual.sum()) / (total_c - len(g))
        rmses.append(np.sqrt(np.mean((g.actual - m) ** 2)))
    got = {r.target: r for r in jobs.baseline_compare_job(spark, folder).collect()}["rem_pct"]
    assert got.baseline_rmse == pytest.approx(np.mean(rmses), rel=1e-9)


def test_importance_and_roundtrip(spark, tmp_path):
    folder = folder_of("sf0.01")
    imp = jobs.feature_importance_job(spark, folder).collect()
    by_target = {}
    for r in imp:
        by_target.setdefault(r.target, []).append(r)
    for t, rows in by_target.items():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 14
        assert all(r.importance >= 0 for r in rows) and sum(r.importance for r in rows) <= 1 + 1e-9
        assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    round_trip = jobs.model_roundtrip_job(spark, folder).collect()
    assert len(round_trip) == 4 and all(r.max_abs_diff == 0 and r.n_features == 14 for r in round_trip)
    with pytest.raises(FileNotFoundError):
        models.load_models(str(tmp_path / "nothing-here"))


def test_scoring_laws(spark):
    folder = folder_of("sf0.01")
    a = {r.session_index: r for r in jobs.model_scoring_job(spark, folder, noise_seed=3).collect()}
    b = {r.session_index: r for r in jobs.model_scoring_job(spark, folder, noise_seed=3).collect()}
    assert a == b
    for r in a.values():
        assert 0.5 <= r.sleep_efficiency <= 0.99 and 0 <= r.awakenings <= 12
        assert abs(r.rem_pct + r.deep_pct + r.light_pct - 100) <= 0.1


def test_untrained_target_fallback(spark):
    bundle = models.OutcomeModels(inputs=[], medians={})
    df = spark.createDataFrame([(1,)], "session_index bigint")
    r = models.score_labels(bundle, df).collect()[0]
    assert r.sleep_efficiency == 0.75 and r.awakenings == 2
    assert r.rem_pct + r.deep_pct + r.light_pct == pytest.approx(100)


def test_larger_tables_train_in_more_partitions(spark):
    rows = spark.range(1000)
    assert models.dealt_by_key(rows, "id").rdd.getNumPartitions() == 4
    dealt = models.dealt_by_key(rows, "id", partition_rows=100)
    assert dealt.rdd.getNumPartitions() == 10 and dealt.count() == 1000
    again = models.dealt_by_key(rows.repartition(7), "id", partition_rows=100)
    assert again.rdd.glom().collect() == dealt.rdd.glom().collect()


@pytest.fixture
def fits(monkeypatch):
    """Targets of the forests fitted during a test that starts without any."""
    asked, pipeline = [], models.forest_pipeline
    monkeypatch.setattr(jobs, "_TRAINED", {})
    monkeypatch.setattr(jobs, "_FITTED", {})
    monkeypatch.setattr(models, "forest_pipeline", lambda inputs, target, *a, **k: asked.append(target) or pipeline(inputs, target, *a, **k))
    return asked


def test_remedy_gains_fit_one_forest(spark, sf0001, fits):
    gains = {(r.session_index, r.remedy): r for r in jobs.bedroom_remedy_gains_job(spark, sf0001).collect()}
    assert fits == ["sleep_efficiency"]
    # Training on all outcomes and folds gives the same forest.
    whole = models.train_outcome_models(jobs.survey_model_table(spark, sf0001))[0]
    from sensorframe.plans.sessions import sessions_table
    assert gains == {(r.session_index, r.remedy): r for r in jobs.remedy_gains(sessions_table(spark, sf0001), whole).collect()}


def test_importance_and_scoring_fit_one_forest_per_outcome(spark, sf0001, fits):
    ranked = jobs.feature_importance_job(spark, sf0001).collect()
    assert sorted(fits) == ["awakenings", "deep_pct", "rem_pct", "sleep_efficiency"]
    assert jobs.model_scoring_job(spark, sf0001).count() and len(fits) == 4
    # Cross-validation takes these forests over and adds five per outcome.
    assert models.feature_importance(jobs.trained(spark, sf0001)[0]).collect() == ranked and len(fits) == 24
