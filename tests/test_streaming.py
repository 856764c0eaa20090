"""Streaming feature upsert: late and repeated rows, restart from saved progress."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from sensorframe.operators.series import session_features
from sensorframe.plans.streaming import session_features_incremental_job
from sensorframe.streaming import incremental_features as inc
from tests.conftest import assert_frames_match


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_stream_with_restart_equals_batch(spark, tmp_path):
    readings = spark.read.parquet(os.path.join(folder_of("odd"), "night_readings.parquet"))
    staged = tmp_path / "staged"
    # Rows are cut into files by a hash of the step, so most sessions arrive over several files
    # (late rows), and every tenth row is written twice in a later file (repeats).
    parts = readings.withColumn("_part", F.pmod(F.xxhash64("step", "session_index"), F.lit(4)))
    for p in range(4):
        chunk = parts.filter(F.col("_part") == p).drop("_part")
        if p == 3:
            chunk = chunk.unionByName(readings.filter(F.pmod(F.col("step"), F.lit(10)) == 0))
        chunk.coalesce(1).write.parquet(str(staged / f"part{p}"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()

    def deliver(p):
        src = staged / f"part{p}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(src / name, incoming / f"p{p}-{name}")

    work = str(tmp_path / "work")
    for p in (0, 1):
        deliver(p)
    q = inc.start_incremental_features(spark, inc.readings_stream(spark, str(incoming), readings.schema,
                                                                  files_per_batch=1), work, buckets=8)
    q.awaitTermination()
    partial = inc.read_features(spark, work).count()
    for p in (2, 3):
        deliver(p)
    q = inc.start_incremental_features(spark, inc.readings_stream(spark, str(incoming), readings.schema,
                                                                  files_per_batch=1), work, buckets=8)
    q.awaitTermination()
    final = inc.read_features(spark, work)
    expected = session_features(readings)
    assert partial > 0
    assert final.select("session_index").distinct().count() == final.count()
    assert_frames_match(final.select(*expected.columns).toPandas(), expected.toPandas())


def test_job_on_folder(spark):
    out = session_features_incremental_job(spark, folder_of("sf0.001"))
    expected = session_features(spark.read.parquet(os.path.join(folder_of("sf0.001"), "night_readings.parquet")))
    assert_frames_match(out.select(*expected.columns).toPandas(), expected.toPandas())
