"""Hand-computed answers on small tables, for cases where a wrong result would be easy to miss."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from sensorframe.functions.columns import keyed_uniform
from sensorframe.operators import augment, filters, models, series
from sensorframe.plans.models import room_night_scores
from sensorframe.plans.room import room_night_features
from sensorframe.sources import room_log
from sensorframe.sources.thermostat import thermostat_minutes

READING = "room_id long, sensor_id long, date string, Temperature double, Humidity double, Light double, CO2 double, HumidityRatio double, Occupancy int"


def test_poisson_draws_at_a_large_rate(spark):
    lam = F.lit(1000.0)
    draws = spark.range(400).select(augment.poisson_draw(keyed_uniform(1, F.col("id"), "n"), lam, F.lit(2400)).alias("k"))
    mean, spread = draws.agg(F.avg("k"), F.stddev_samp("k")).first()
    assert abs(mean - 1000) < 8 and 27 < spread < 37
    edge = spark.range(1).select(augment.poisson_draw(F.lit(0.5), F.lit(0.0), F.lit(40)).alias("k")).first()
    assert edge.k == 0


def test_ingest_without_any_valid_time(spark, tmp_path):
    raw = spark.createDataFrame([(1, 1, "never", 20.0, None, None, None, None, 0)], READING)
    assert room_log.ingest_room_log(spark, raw, str(tmp_path / "log")).count() == 0


def test_r2_is_averaged_before_it_is_floored(spark):
    # R² is 1 in fold 0 and -3 in fold 1, so -1 on average.
    rows = [(0, 0.0, 0.0), (0, 2.0, 2.0), (1, 0.0, 2.0), (1, 2.0, 0.0)]
    got = models.baseline_compare({"y": spark.createDataFrame(rows, "fold int, actual double, predicted double")}).first()
    assert got.model_r2 == 0 and got.model_rmse == pytest.approx(1.0)


def test_room_thresholds_leave_readings_in_place(spark):
    readings = spark.createDataFrame([(1, datetime.datetime(2025, 1, 1, 23), float(i)) for i in range(100)],
                                     "room_id long, ts timestamp_ntz, temperature double")
    for out in (filters.night_hours(readings), filters.quantile_trim(readings)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(room_id" not in plan
    assert filters.quantile_trim(readings).count() == 90


def test_thermostat_minutes(spark):
    at = datetime.datetime(2025, 1, 1, 10, 0)
    sec = datetime.timedelta(seconds=1)
    rows = [(1, at + 29 * sec, 20.0, " HEAT"), (1, at - 30 * sec, 19.0, "ERR"), (1, at + 29 * sec, 21.0, None),
            (1, at + 30 * sec, -99.0, "auto"), (1, at + 30 * sec, float("nan"), None)]
    raw = spark.createDataFrame(rows, "device_id long, ts timestamp_ntz, indoor_temp double, hvac_mode string").withColumns(
        {c: F.lit(None).cast("double") for c in ("outdoor_temp", "setpoint_temp", "relative_humidity")})
    got = {r.minute: (r.indoor_temp, r.hvac_mode) for r in thermostat_minutes(raw.unionByName(raw)).collect()}
    assert got == {at: (21.0, "heat"), at + 60 * sec: (None, None)}


def test_long_sessions_are_one_series(spark):
    rows = [(s, i, None if i % 7 < 5 else 18.0 + i % 4, 20.0 if 8 <= i < 14 else 1.0, 60.0 if i % 9 == 0 else None, float(i))
            for s in (1, 2) for i in range(30 * s)] + [(1, 3, None, 1.0, None, 3.0)]
    df = spark.createDataFrame(rows, "session_index long, step int, temperature double, light double, sound double, humidity double")
    got = {r.session_index: r.asDict() for r in series.long_session_features(df, bucket_steps=4).collect()}
    whole = {r.session_index: r.asDict() for r in series.session_features(df).collect()}
    assert got[1]["light_event_count"] == 1 and set(got) == {1, 2}
    for s in whole:
        assert got[s] == pytest.approx(whole[s])


def test_nights_of_a_room_sensor(spark):
    at = datetime.datetime
    rows = [(at(2025, 3, 1, 22, 0), 20.0, 0.0), (at(2025, 3, 1, 22, 4), 22.0, 30.0), (at(2025, 3, 2, 5, 59), 24.0, 600.0),
            (at(2025, 3, 2, 6, 0), 30.0, 5.0), (at(2025, 3, 2, 23, 0), 85.0, 4.0)]
    df = spark.createDataFrame([(1, 2, t, a, b, None) for t, a, b in rows],
                               "room_id long, sensor_id long, ts timestamp_ntz, temperature double, light double, humidity double")
    first, second = room_night_features(df).orderBy("night_date").collect()
    assert (first.night_date, first.n_steps, first.temp_mean, first.temp_max_rate_change) == (datetime.date(2025, 3, 1), 2, 22.5, 3.0)
    assert (first.light_max, first.light_event_count, first.humidity_mean) == (15.0, 1, None)
    assert (second.night_date, second.n_steps, second.temp_mean, second.light_mean) == (datetime.date(2025, 3, 2), 1, None, 4.0)
    sessions = spark.createDataFrame([(i, float(i % 5 + 18), float(i % 3), 0.5 + i % 5 / 10) for i in range(60)],
                                     "session_index long, temp_mean double, light_mean double, sleep_efficiency double")
    scores = {r.night_date.day: r.predicted_efficiency for r in room_night_scores(room_night_features(df), sessions, trees=5).collect()}
    assert 0.5 <= round(scores[1], 9) <= 0.9 and scores[2] is None
