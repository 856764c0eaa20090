"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from sensorframe.session import build_session

TABLES = ("room_log", "thermostat_log", "sleep_survey", "night_readings", "night_strata",
          "sleep_sessions", "stratum_params")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="sensorframe-test-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": root, "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setCheckpointDir(root)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v, digits)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual, 12), rows_of(expected, 12)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert x == pytest.approx(float(y), rel=rel, abs=10 ** -digits), (ra, re_)
            elif isinstance(x, (int,)) and isinstance(y, float):
                assert float(x) == pytest.approx(y, rel=rel, abs=10 ** -digits), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, sql: str, folder: str, digits: int = 6, rel: float = 1e-6):
    """Run ``sql`` in DuckDB over the folder's tables and compare with the Spark result."""
    actual = df.toPandas()
    expected = duck(folder).execute(sql).fetchdf()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_frames_match(actual, expected, digits, rel)
    return actual
