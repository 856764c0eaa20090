"""Jobs that clean session context and augment session tables with reproducible draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import augment
from sensorframe.sources import strata
from sensorframe.sources.tables import read_table

STRATA_INGEST_SQL = """
WITH c AS (
  SELECT session_index, night_date,
    CASE WHEN lower(trim(season, ' \t\n\r')) IN ('winter', 'spring', 'summer', 'fall') THEN lower(trim(season, ' \t\n\r')) END AS season,
    CASE WHEN lower(trim(age_group, ' \t\n\r')) IN ('young', 'middle', 'senior') THEN lower(trim(age_group, ' \t\n\r')) END AS age_group,
    CASE WHEN lower(trim(sensitivity, ' \t\n\r')) IN ('low', 'normal', 'high') THEN lower(trim(sensitivity, ' \t\n\r')) END AS sensitivity
  FROM night_strata
)
SELECT session_index,
  CASE WHEN min(night_date) = max(night_date) THEN min(night_date) END AS night_date,
  CASE WHEN min(season) = max(season) THEN min(season) END AS season,
  CASE WHEN min(age_group) = max(age_group) THEN min(age_group) END AS age_group,
  CASE WHEN min(sensitivity) = max(sensitivity) THEN min(sensitivity) END AS sensitivity,
  count(*)::BIGINT AS n_rows
FROM c GROUP BY session_index
"""

TIME_GRID_SQL = """
SELECT session_index, unnest(range(0, 96))::INT AS step, 5.0 * unnest(range(0, 96)) AS t
FROM (SELECT DISTINCT session_index FROM night_strata)
"""

ADD_PERIODIC_SQL = """
WITH r AS (
  SELECT DISTINCT ON (session_index, step) session_index, step,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS base
  FROM night_readings
)
SELECT session_index, step, base, base + 1.0 * sin(2 * pi() * (5.0 * step) / 60.0) AS value FROM r
"""


def strata_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return strata.session_strata(read_table(spark, data_dir, "night_strata"))


def strata_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean strata levels, one row per session."""
    return strata_table(spark, data_dir)


def _params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stratum_params")


def balanced_strata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A balanced strata schedule with one row per session of the context table."""
    n = read_table(spark, data_dir, "night_strata").select("session_index").distinct().count()
    return augment.balanced_strata(spark, _params(spark, data_dir), n)


def random_columns_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded per-stratum draws for every session."""
    return augment.random_columns(strata_table(spark, data_dir), _params(spark, data_dir), seed)


def time_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 480-minute, 5-minute grid of every session."""
    return augment.time_grid(read_table(spark, data_dir, "night_strata"))


def add_periodic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature plus a one-degree sine of period 60 minutes."""
    return augment.add_periodic(read_table(spark, data_dir, "night_readings"), "temperature", "sine", 1.0, 60.0)


def add_noise_job(spark: SparkSession, data_dir: str, kind: str = "pink", seed: int = 42) -> DataFrame:
    """Reproducible 1/f noise for every session's steps."""
    return augment.add_noise(read_table(spark, data_dir, "night_readings"), kind, seed)


def sample_events_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Poisson light events per session from its stratum's rates."""
    return augment.sample_events(strata_table(spark, data_dir), _params(spark, data_dir), seed)


def overlay_intervals_job(spark: SparkSession, data_dir: str, mode: str = "rectangle", seed: int = 42) -> DataFrame:
    """Sampled light events laid over each session's light readings."""
    events = sample_events_job(spark, data_dir, seed)
    return augment.overlay_intervals(read_table(spark, data_dir, "night_readings"), events, "light", mode)
