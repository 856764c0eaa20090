"""Session features against DuckDB and against worked examples."""

from __future__ import annotations

import pytest

from sensorframe.operators import series
from sensorframe.plans import features as jobs
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (jobs.session_features_job, jobs.SESSION_FEATURES_SQL),
    (jobs.series_stats_job, jobs.SERIES_STATS_SQL),
    (jobs.time_in_band_job, jobs.TIME_IN_BAND_SQL),
    (jobs.rate_of_change_job, jobs.RATE_OF_CHANGE_SQL),
    (jobs.rising_edges_job, jobs.RISING_EDGES_SQL),
    (jobs.energy_mean_level_job, jobs.ENERGY_MEAN_LEVEL_SQL),
    (jobs.threshold_episodes_job, jobs.THRESHOLD_EPISODES_SQL),
    (jobs.series_head_job, jobs.SERIES_HEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("sf0.01").replace("sf0.01", "odd")
    compare_with_sql(job(spark, folder), sql, folder)


def _readings(spark, rows, channels=("temperature", "light", "sound", "humidity")):
    schema = "session_index bigint, step int, " + ", ".join(f"{c} double" for c in channels)
    return spark.createDataFrame([tuple([k, s] + list(v)) for k, s, v in rows], schema)


def _flat(spark, key, **channels):
    n = 96
    names = list(channels)
    return [(key, s, tuple(channels[c][s] if isinstance(channels[c], list) else channels[c] for c in names))
            for s in range(n)], names


def test_flat_temperature(spark):
    rows, names = _flat(spark, 1, temperature=20.0, light=0.0)
    out = series.session_features(_readings(spark, rows, names)).collect()[0]
    assert out.temp_std == 0 and out.temp_range == 0 and out.temp_mean_rate_change == 0
    assert out.light_event_count == 0 and out.light_total_exposure_minutes == 0
    assert out.light_disruption_score == 0
    assert "sound_mean_db" not in out.asDict()


def test_flat_warm_and_step(spark):
    rows, names = _flat(spark, 1, temperature=25.0)
    step_rows, _ = _flat(spark, 2, temperature=[22.0] * 48 + [19.0] * 48)
    out = {r.session_index: r for r in series.session_features(_readings(spark, rows + step_rows, names)).collect()}
    assert out[1].temp_above_21_minutes == 480 and out[1].temp_optimal_fraction == 0
    assert out[2].temp_above_21_minutes == 240


def test_worked_examples(spark):
    temps = [17.0, 18.0, 21.0, 22.0]
    lights = [20.0, 30.0, 10.0, 0.0, 50.0]
    rows = [(1, i, (temps[i] if i < 4 else None, lights[i], 40.0 if i == 0 else (60.0 if i == 1 else None), 45.0))
            for i in range(5)]
    out = series.session_features(_readings(spark, rows)).collect()[0]
    assert out.temp_below_18_minutes == 5 and out.temp_above_21_minutes == 5
    assert out.temp_optimal_fraction == 0.5
    assert out.temp_mean_rate_change == pytest.approx(5 / 3) and out.temp_max_rate_change == 3
    assert out.light_event_count == 2 and out.light_disruption_score == 500
    assert out.sound_leq_db == pytest.approx(57.032914, abs=1e-6)
    assert out.humidity_comfort_fraction == 1 and out.humidity_out_of_range_minutes == 0


def test_null_gap_and_duplicates(spark):
    # A NULL between two samples above the threshold neither ends nor extends the run;
    # a repeated step counts once; NaN counts as missing.
    rows = [(7, 0, (None, 20.0, None, None)), (7, 1, (None, None, None, None)), (7, 2, (None, 30.0, None, None)),
            (7, 2, (None, 30.0, None, None)), (7, 3, (None, float("nan"), None, None)), (7, 4, (None, 5.0, None, None))]
    df = _readings(spark, rows)
    eps = series.threshold_episodes(df).collect()
    assert [(e.episode, e.start_step, e.end_step, e.n_samples) for e in eps] == [(1, 0, 2, 2)]
    feats = series.session_features(df).collect()[0]
    assert feats.light_event_count == 1 and feats.temp_mean is None and feats.temp_above_21_minutes is None
    assert feats.light_disruption_score == pytest.approx(eps[0].mean_level * eps[0].duration_minutes)


def test_one_exchange(spark, sf001):
    plan = jobs.session_features_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan


def test_empty_session_dropped(spark):
    rows = [(1, 0, (None, None, None, None)), (2, 0, (20.0, None, None, None))]
    out = series.session_features(_readings(spark, rows)).collect()
    assert [r.session_index for r in out] == [2]
