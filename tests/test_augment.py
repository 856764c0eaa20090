"""Strata ingest and augmentation: DuckDB checks, brute force and distribution laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.operators import augment
from sensorframe.plans import augment as jobs
from tests.conftest import compare_with_sql, duck


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("job,sql", [(jobs.strata_ingest_job, jobs.STRATA_INGEST_SQL),
                                     (jobs.time_grid_job, jobs.TIME_GRID_SQL),
                                     (jobs.add_periodic_job, jobs.ADD_PERIODIC_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    compare_with_sql(job(spark, folder_of(scale)), sql, folder_of(scale))


def test_balanced_strata_counts(spark):
    params = spark.read.parquet(os.path.join(folder_of("sf0.01"), "stratum_params.parquet"))
    df = augment.balanced_strata(spark, params, 5000)
    seasons = {r.season: r["count"] for r in df.groupBy("season").count().collect()}
    ages = {r.age_group: r["count"] for r in df.groupBy("age_group").count().collect()}
    assert seasons == {"winter": 1250, "spring": 1250, "summer": 1250, "fall": 1250}
    assert ages == {"young": 1668, "middle": 1668, "senior": 1664}
    odd = augment.balanced_strata(spark, params, 7).orderBy("row").collect()
    assert [r.season for r in odd[4:]] == ["winter", "spring", "summer"]


def test_time_grid_zero_duration(spark):
    keys = spark.createDataFrame([(1,), (2,)], "session_index bigint")
    assert augment.time_grid(keys, duration=0).count() == 0
    assert augment.time_grid(keys, duration=12, interval=5).count() == 6


def test_periodic_shapes(spark):
    df = spark.createDataFrame([(1, s, 0.0) for s in range(12)], "session_index bigint, step int, temperature double")
    saw = {r.step: r.value for r in augment.add_periodic(df, shape="sawtooth", amplitude=2.0, period=30.0).collect()}
    assert saw[0] == pytest.approx(2.0) and saw[3] == pytest.approx(2.0 * (1 - 0.5))
    sq = {r.step: r.value for r in augment.add_periodic(df, shape="square", amplitude=1.0, period=60.0).collect()}
    assert sq[0] == 0.0 and sq[1] == 1.0 and sq[7] == -1.0


def test_random_columns_laws(spark):
    folder = folder_of("sf0.1")
    a = jobs.random_columns_job(spark, folder)
    rows = {r.session_index: (r.temp_offset, r.light_events_expected) for r in a.collect()}
    strata = jobs.strata_table(spark, folder).repartition(3)
    params = spark.read.parquet(os.path.join(folder, "stratum_params.parquet"))
    again = {r.session_index: (r.temp_offset, r.light_events_expected) for r in augment.random_columns(strata, params).collect()}
    assert rows == again
    other = {r.session_index: r.temp_offset for r in augment.random_columns(strata, params, seed=7).collect()}
    assert any(other[k] != rows[k][0] for k in rows)
    assert all(10 <= v[0] <= 35 and v[1] > 0 for v in rows.values())
    # Per stratum, sample means are near the parameters (temperature mean, exponential mean).
    joined = augment.with_stratum_params(strata, params, ["temp_mean_c", "temp_std_c", "light_event_rate"]) \
        .join(a, "session_index")
    stats = joined.groupBy("temp_mean_c", "temp_std_c", "light_event_rate").agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp_offset").alias("mt"), F.avg("light_events_expected").alias("ml")).collect()
    for s in stats:
        if s.n >= 20:
            assert abs(s.mt - s.temp_mean_c) <= 4 * s.temp_std_c / math.sqrt(s.n) + 1e-9
            assert abs(s.ml - s.light_event_rate) <= 4 * s.light_event_rate / math.sqrt(s.n)


def test_noise_laws(spark):
    folder = folder_of("sf0.01")
    pink = jobs.add_noise_job(spark, folder, "pink")
    per = pink.groupBy("session_index").agg(F.avg("noise").alias("m"), F.stddev_pop("noise").alias("s"),
                                            F.count(F.lit(1)).alias("n")).collect()
    for r in per:
        if r.n > 1:
            assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9
    white = jobs.add_noise_job(spark, folder, "white")
    agg = white.agg(F.avg("noise").alias("m"), F.stddev_pop("noise").alias("s"), F.count(F.lit(1)).alias("n")).first()
    assert abs(agg.m) < 4 / math.sqrt(agg.n) and abs(agg.s - 1) < 4 * math.sqrt(0.5 / agg.n)
    shuffled = augment.add_noise(spark.read.parquet(os.path.join(folder, "night_readings.parquet")).repartition(5), "pink")
    a = {(r.session_index, r.step): r.noise for r in pink.collect()}
    b = {(r.session_index, r.step): r.noise for r in shuffled.collect()}
    assert a == b


def test_pink_matches_irfft(spark):
    df = spark.createDataFrame([(3, s) for s in range(10)], "session_index bigint, step int")
    out = [r.noise for r in augment.add_noise(df, "pink", seed=5).orderBy("step").collect()]
    u = [r.u for r in spark.range(6).select(augment.keyed_uniform(5, F.lit(3), F.col("id"), "pink").alias("u"))
         .orderBy(F.col("id")).collect()]
    ph = 2 * np.pi * np.array(u)
    x = np.fft.irfft((1 / np.sqrt(np.arange(1, 7))) * np.exp(1j * ph), n=10)
    x = (x - x.mean()) / x.std()
    assert np.allclose(out, x, atol=1e-12)


def test_sample_events_and_overlay(spark):
    folder = folder_of("sf0.1")
    ev = jobs.sample_events_job(spark, folder)
    rows = ev.collect()
    assert all(0 <= r.start_step <= 95 and r.n_steps >= 1 and 20 <= r.amplitude <= 300 for r in rows)
    again = {(r.session_index, r.event): r for r in jobs.sample_events_job(spark, folder).collect()}
    assert {(r.session_index, r.event): r for r in rows} == again
    # Mean event count per stratum is within 4 standard errors of its Poisson rate.
    strata = jobs.strata_table(spark, folder)
    params = spark.read.parquet(os.path.join(folder, "stratum_params.parquet"))
    withp = augment.with_stratum_params(strata, params, ["light_event_rate", "sensitivity_multiplier"])
    counts = ev.groupBy("session_index").agg(F.count(F.lit(1)).alias("c"))
    per = withp.join(counts, "session_index", "left").withColumn("c", F.coalesce("c", F.lit(0))) \
        .withColumn("lam", F.col("light_event_rate") * F.col("sensitivity_multiplier")) \
        .groupBy("lam").agg(F.avg("c").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    for p in per:
        assert abs(p.m - p.lam) <= 4 * math.sqrt(p.lam / p.n) + 1e-9

    base = spark.createDataFrame([(1, s, 1.0) for s in range(10)] + [(1, 3, 1.0)], "session_index bigint, step int, light double")
    events = spark.createDataFrame([(1, 1, 2, 3, 10.0), (1, 2, 3, 20, 5.0)],
                                   "session_index bigint, event int, start_step int, n_steps int, amplitude double")
    rect = {r.step: r.added for r in augment.overlay_intervals(base, events).collect()}
    assert [rect[s] for s in range(10)] == [0, 0, 10, 15, 15, 5, 5, 5, 5, 5]
    dec = {r.step: r.added for r in augment.overlay_intervals(base, events, mode="decay", tau=1.0).collect()}
    assert dec[2] == pytest.approx(10.0) and dec[3] == pytest.approx(max(10 * math.exp(-1), 5.0))
    assert dec[6] == pytest.approx(5 * math.exp(-3)) and dec[7] == 0


def test_broadcast_if_small_marks_only_tables_within_the_bound(spark):
    from sensorframe.operators.joins import broadcast_if_small
    small = spark.range(5)
    hinted = broadcast_if_small(small, max_rows=5)
    kept = broadcast_if_small(small, max_rows=4)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in kept._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(r.id for r in hinted.collect()) == [0, 1, 2, 3, 4]
