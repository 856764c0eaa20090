"""Gap reports, heating runs, remedy gains, invented nights and correlations, on small tables with known answers."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from sensorframe.operators import heating
from sensorframe.operators.heating import heating_cycles
from sensorframe.plans import models as model_jobs
from sensorframe.plans import sessions as session_jobs
from sensorframe.plans.synthetic import synthetic_dataset_build_job

START = datetime.datetime(2025, 1, 1, 23, 50)


def at(minute, second=0):
    return START + datetime.timedelta(minutes=minute, seconds=second)


def test_heating_runs(spark):
    """Heat for 5 minutes every half hour across midnight, a gap of an hour, then cooling."""
    modes = {m: "heat" if m % 30 < 5 else "idle" for m in range(100)} | {160 + m: "cool" for m in range(3)}
    rows = [(1, at(m), mode, None if m == 30 else 20.0 + m % 30 / 10) for m, mode in modes.items()] + [(1, at(7), None, 9.0)]
    got = heating_cycles(spark.createDataFrame(rows, "device_id long, minute timestamp_ntz, hvac_mode string, indoor_temp double"))
    found = [(r.start_minute, r.end_minute, r.hvac_mode, r.run_minutes, r.cycle_minutes, r.temp_change and round(r.temp_change, 3))
             for r in got.orderBy("start_minute").collect()]
    assert found == [(at(0), at(4), "heat", 5, None, 0.4), (at(30), at(34), "heat", 5, 30, 0.3), (at(60), at(64), "heat", 5, 30, 0.4),
                     (at(90), at(94), "heat", 5, None, 0.4), (at(160), at(162), "cool", 3, None, 0.2)]


def test_runs_over_several_days_are_summed_up_by_day(spark, monkeypatch):
    """Device 1 heats over two midnights, without a temperature on the last day; one row has no device and one no minute."""
    rows = [(1, at(m), "idle" if m < 5 else "heat", 20.0 + m / 1000 if m < 1400 else None) for m in range(1500)]
    rows += [(None, at(0), "heat", 1.0), (2, None, "heat", 1.0), (2, at(3), "cool", None)]
    kept = []

    def counted(df, name):
        kept.append(df.count())
        return df

    monkeypatch.setattr(heating, "written", counted)
    got = heating_cycles(spark.createDataFrame(rows, "device_id long, minute timestamp_ntz, hvac_mode string, indoor_temp double"))
    found = {(r.device_id, r.start_minute, r.end_minute, r.hvac_mode, r.run_minutes, r.cycle_minutes, r.temp_change and round(r.temp_change, 3))
             for r in got.collect()}
    assert found == {(1, at(5), at(1499), "heat", 1495, None, 1.394), (2, at(3), at(3), "cool", 1, None, None)}
    assert kept == [7]  # pieces of runs, not minutes


def test_invented_nights_and_remedies(spark, sf0001):
    got = synthetic_dataset_build_job(spark, sf0001, n=720)
    assert len(got.columns) == 44 and got.count() == 720 and got.select("session_id").distinct().count() == 720
    rows = got.toPandas()
    assert rows["light_pct"].notna().all() and set(rows["season"].value_counts()) == {180}
    series = np.stack(rows["ts_temperature"])
    assert series.shape == (720, 96) and np.mean([np.corrcoef(s[:-1], s[1:])[0, 1] for s in series]) > 0.8
    assert np.stack(rows["ts_light"]).min() >= 0 and np.stack(rows["ts_sound"]).max() <= 120
    damp = np.stack(rows["ts_humidity"])
    assert damp.min() >= 10 and damp.max() <= 95
    params = spark.read.parquet(f"{sf0001}/stratum_params.parquet").toPandas()
    for p in params.itertuples():
        same = rows[(rows.season == p.season) & (rows.age_group == p.age_group) & (rows.sensitivity == p.sensitivity)]
        assert abs(same.temp_mean.mean() - p.temp_mean_c) < 4 * p.temp_std_c / len(same) ** 0.5
    gains = model_jobs.remedy_gains(session_jobs.sessions_table(spark, sf0001), model_jobs.trained(spark, sf0001)[0]).toPandas()
    assert set(gains["remedy"].value_counts().index) == {"temperature", "light", "sound", "humidity", "all"}
    assert (gains.groupby("session_index")["baseline"].nunique() == 1).all() and gains["gain"].abs().max() > 0
