"""Room log jobs against DuckDB, plus ingest and profile properties."""

from __future__ import annotations

import os

import pytest

from sensorframe.plans import room as jobs
from sensorframe.sources import room_log
from sensorframe.sources.tables import read_table
from tests.conftest import compare_with_sql, data_dir, duck

CASES = [
    (jobs.room_readings_job, jobs.SENSOR_LOG_INGEST_SQL),
    (jobs.night_hours_filter_job, jobs.NIGHT_HOURS_FILTER_SQL),
    (jobs.quantile_trim_job, jobs.QUANTILE_TRIM_SQL),
    (jobs.plausible_range_filter_job, jobs.PLAUSIBLE_RANGE_FILTER_SQL),
    (jobs.sensor_baseline_job, jobs.SENSOR_BASELINE_SQL),
    (jobs.light_event_rate_job, jobs.LIGHT_EVENT_RATE_SQL),
    (jobs.lag_autocorr_job, jobs.LAG_AUTOCORR_SQL),
    (jobs.acf_job, jobs.ACF_SQL),
    (jobs.null_profile_job, jobs.NULL_PROFILE_SQL),
]


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = folder_of(scale)
    compare_with_sql(job(spark, folder), sql, folder, rel=1e-6)


def test_ingest_quarantine_and_rerun(spark, tmp_path):
    folder = data_dir("sf0.01")
    raw = read_table(spark, folder, "room_log")
    out = str(tmp_path / "ingest")
    first = room_log.ingest_room_log(spark, raw, out).count()
    # A second run into the same folder, as after a restart, neither loses nor repeats rows.
    second = room_log.ingest_room_log(spark, raw, out).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    con = duck(folder)
    expected = con.execute(jobs.SENSOR_LOG_INGEST_SQL.replace("SELECT * FROM readings", "SELECT count(*) FROM readings")).fetchone()[0]
    assert first == second == expected
    assert quarantined.count() > 0 and "date" in quarantined.columns
    assert quarantined.filter("Temperature is not null").count() > 0


def test_approx_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.room_id: r for r in jobs.approx_room_quantiles_job(spark, folder).collect()}
    con = duck(folder)
    vals = con.execute(jobs.ROOM_READINGS_SQL + "SELECT room_id, list(temperature ORDER BY temperature) FROM readings WHERE temperature IS NOT NULL GROUP BY room_id").fetchall()
    for room, xs in vals:
        n = len(xs)
        assert got[room].n == n
        for p, name in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = getattr(got[room], name)
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_exact_when_small(spark):
    folder = data_dir("sf0.01")
    got = {r.column: r.n_distinct for r in jobs.approx_distinct_profile_job(spark, folder).collect()}
    con = duck(folder)
    for c in ["room_id", "sensor_id", "date", "Temperature", "Light", "Humidity", "CO2", "HumidityRatio", "Occupancy"]:
        expr = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in ("Temperature", "Light", "Humidity", "CO2", "HumidityRatio") else c
        true = con.execute(f"SELECT count(DISTINCT {expr}) FROM room_log").fetchone()[0]
        if true < 1000:
            assert got[c] == true, c
        else:
            assert abs(got[c] - true) <= 0.05 * true, c
