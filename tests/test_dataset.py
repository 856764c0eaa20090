"""Labelled table build, CSV round trip, manifest and calibration profile."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorframe.functions.columns import uuid_text
from sensorframe.plans import dataset as jobs
from sensorframe.plans.features import session_features_job
from sensorframe.sources import export


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_uuid_example(spark):
    df = spark.createDataFrame([(1, 255)], "i bigint, s bigint")
    assert df.select(uuid_text("i", "s")).first()[0] == "00000000-0000-0001-0000-0000000000ff"


def test_calibration_figures(spark):
    rows = {r.measure: r for r in jobs.reference_calibration_job(spark, folder_of("sf0.01")).collect()}
    low, mean, high = (rows[f"night temperature {x}"].value for x in ("min", "mean", "max"))
    assert low <= mean <= high
    assert rows["readings per light event"].value >= 1 and rows["light events per 480 readings"].value > 0
    assert 20 <= rows["heating period in minutes"].value <= 120
    assert all(r.n_samples > 0 for r in rows.values())


def test_changed_csv_is_noticed(spark, tmp_path, monkeypatch):
    sessions = spark.read.parquet(os.path.join(folder_of("odd"), "sleep_sessions.parquet"))
    assert export.checked_session_csv(sessions, str(tmp_path / "good")).count() == sessions.count()
    write = export.write_session_csv
    monkeypatch.setattr(export, "write_session_csv", lambda df, path: write(df.withColumn("season", F.lit("x")), path))
    with pytest.raises(ValueError):
        export.checked_session_csv(sessions, str(tmp_path / "bad"))
