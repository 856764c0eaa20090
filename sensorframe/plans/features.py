"""Jobs that reduce bedroom night series to per-session features.

Each job reads ``night_readings`` from a data folder and returns a DataFrame.
The SQL constants state the same results in DuckDB's dialect over tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.operators import series
from sensorframe.sources.tables import read_table

# Shared DuckDB prelude: de-duplicated steps with NaN as NULL and the previous present sample.
READINGS_PREV_SQL = """
WITH r AS (
  SELECT DISTINCT ON (session_index, step) session_index, step,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(light) THEN NULL ELSE light END AS light,
    CASE WHEN isnan(sound) THEN NULL ELSE sound END AS sound,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity
  FROM night_readings
), p AS (
  SELECT *,
    last_value(temperature IGNORE NULLS) OVER w AS pt,
    last_value(light IGNORE NULLS) OVER w AS pl,
    last_value(sound IGNORE NULLS) OVER w AS ps
  FROM r
  WINDOW w AS (PARTITION BY session_index ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""

SESSION_FEATURES_SQL = READINGS_PREV_SQL + """
SELECT session_index,
  CASE WHEN count(temperature) > 0 THEN avg(temperature) END AS temp_mean,
  stddev_pop(temperature) AS temp_std, min(temperature) AS temp_min, max(temperature) AS temp_max,
  max(temperature) - min(temperature) AS temp_range,
  CASE WHEN count(temperature) > 0 THEN 5 * count(*) FILTER (WHERE temperature > 21) END::BIGINT AS temp_above_21_minutes,
  CASE WHEN count(temperature) > 0 THEN 5 * count(*) FILTER (WHERE temperature < 18) END::BIGINT AS temp_below_18_minutes,
  count(*) FILTER (WHERE temperature BETWEEN 18 AND 21) / nullif(count(temperature), 0) AS temp_optimal_fraction,
  CASE WHEN count(temperature) > 0 THEN coalesce(avg(abs(temperature - pt)), 0) END AS temp_mean_rate_change,
  CASE WHEN count(temperature) > 0 THEN coalesce(max(abs(temperature - pt)), 0) END AS temp_max_rate_change,
  avg(light) AS light_mean, stddev_pop(light) AS light_std, max(light) AS light_max, max(light) AS light_peak_lux,
  CASE WHEN count(light) > 0 THEN count(*) FILTER (WHERE light > 10 AND NOT coalesce(pl > 10, false)) END::BIGINT AS light_event_count,
  CASE WHEN count(light) > 0 THEN 5 * count(*) FILTER (WHERE light > 10) END::BIGINT AS light_total_exposure_minutes,
  CASE WHEN count(light) > 0 THEN 5 * coalesce(sum(light) FILTER (WHERE light > 10), 0) END AS light_disruption_score,
  avg(sound) AS sound_mean_db, stddev_pop(sound) AS sound_std_db, max(sound) AS sound_max_db,
  CASE WHEN count(sound) > 0 THEN 5 * count(*) FILTER (WHERE sound > 55) END::BIGINT AS sound_above_55db_minutes,
  CASE WHEN count(sound) > 0 THEN count(*) FILTER (WHERE sound > 55 AND NOT coalesce(ps > 55, false)) END::BIGINT AS sound_event_count,
  10 * log10(avg(power(10, sound / 10)) + 1e-12) AS sound_leq_db,
  avg(humidity) AS humidity_mean, stddev_pop(humidity) AS humidity_std, min(humidity) AS humidity_min,
  max(humidity) AS humidity_max,
  CASE WHEN count(humidity) > 0 THEN 5 * count(*) FILTER (WHERE humidity < 30 OR humidity > 60) END::BIGINT AS humidity_out_of_range_minutes,
  count(*) FILTER (WHERE humidity BETWEEN 30 AND 60) / nullif(count(humidity), 0) AS humidity_comfort_fraction
FROM p
GROUP BY session_index
HAVING count(temperature) + count(light) + count(sound) + count(humidity) > 0
"""

SERIES_STATS_SQL = READINGS_PREV_SQL + """
, l AS (
  SELECT session_index, 'temperature' AS channel, temperature AS v FROM r
  UNION ALL SELECT session_index, 'light', light FROM r
  UNION ALL SELECT session_index, 'sound', sound FROM r
  UNION ALL SELECT session_index, 'humidity', humidity FROM r
)
SELECT session_index, channel, count(v)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS std,
  min(v) AS min, max(v) AS max, max(v) - min(v) AS range
FROM l GROUP BY session_index, channel HAVING count(v) > 0
"""

TIME_IN_BAND_SQL = READINGS_PREV_SQL + """
SELECT session_index,
  CASE WHEN count(temperature) > 0 THEN 5 * count(*) FILTER (WHERE temperature > 21) END::BIGINT AS temp_above_21_minutes,
  CASE WHEN count(temperature) > 0 THEN 5 * count(*) FILTER (WHERE temperature < 18) END::BIGINT AS temp_below_18_minutes,
  count(*) FILTER (WHERE temperature BETWEEN 18 AND 21) / nullif(count(temperature), 0) AS temp_optimal_fraction,
  CASE WHEN count(humidity) > 0 THEN 5 * count(*) FILTER (WHERE humidity < 30 OR humidity > 60) END::BIGINT AS humidity_out_of_range_minutes,
  count(*) FILTER (WHERE humidity BETWEEN 30 AND 60) / nullif(count(humidity), 0) AS humidity_comfort_fraction
FROM p GROUP BY session_index HAVING count(temperature) + count(humidity) > 0
"""

RATE_OF_CHANGE_SQL = READINGS_PREV_SQL + """
SELECT session_index,
  coalesce(avg(abs(temperature - pt)), 0) AS temp_mean_rate_change,
  coalesce(max(abs(temperature - pt)), 0) AS temp_max_rate_change
FROM p GROUP BY session_index HAVING count(temperature) > 0
"""

RISING_EDGES_SQL = READINGS_PREV_SQL + """
SELECT session_index,
  CASE WHEN count(light) > 0 THEN count(*) FILTER (WHERE light > 10 AND NOT coalesce(pl > 10, false)) END::BIGINT AS light_event_count,
  CASE WHEN count(sound) > 0 THEN count(*) FILTER (WHERE sound > 55 AND NOT coalesce(ps > 55, false)) END::BIGINT AS sound_event_count
FROM p GROUP BY session_index HAVING count(light) + count(sound) > 0
"""

ENERGY_MEAN_LEVEL_SQL = READINGS_PREV_SQL + """
SELECT session_index, 10 * log10(avg(power(10, sound / 10)) + 1e-12) AS sound_leq_db
FROM p GROUP BY session_index HAVING count(sound) > 0
"""

THRESHOLD_EPISODES_SQL = READINGS_PREV_SQL + """
, e AS (
  SELECT session_index, step, light,
    sum(CASE WHEN light > 10 AND NOT coalesce(pl > 10, false) THEN 1 ELSE 0 END)
      OVER (PARTITION BY session_index ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p
)
SELECT session_index, run::INT AS episode, min(step)::INT AS start_step, max(step)::INT AS end_step,
  count(*)::BIGINT AS n_samples, (5 * count(*))::BIGINT AS duration_minutes, avg(light) AS mean_level
FROM e WHERE light > 10 GROUP BY session_index, run
"""

SERIES_HEAD_SQL = """
WITH r AS (
  SELECT DISTINCT ON (session_index, step) session_index, step,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(light) THEN NULL ELSE light END AS light,
    CASE WHEN isnan(sound) THEN NULL ELSE sound END AS sound,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity
  FROM night_readings
)
SELECT session_index, step, temperature, light, sound, humidity
FROM r QUALIFY row_number() OVER (PARTITION BY session_index ORDER BY step) <= 12
"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "night_readings")


def session_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 environment features of every bedroom session."""
    return series.session_features(_readings(spark, data_dir))


def series_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and spread of each channel per session, one row per session and channel."""
    return series.series_stats(_readings(spark, data_dir))


def _feature_subset(spark: SparkSession, data_dir: str, channels: list[str], columns: list[str],
                    need_previous: list[str]) -> DataFrame:
    df = series.clean_series(_readings(spark, data_dir), channels=channels)
    present = [c for c in channels if c in df.columns]
    exprs = series.feature_exprs(present)
    return series.reduce_series(df, {c: exprs[c] for c in columns if c in exprs}, channels=present,
                                need_previous=need_previous)


def time_in_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes above, below or outside the comfort bands, and the share inside."""
    return _feature_subset(spark, data_dir, ["temperature", "humidity"],
                           ["temp_above_21_minutes", "temp_below_18_minutes", "temp_optimal_fraction",
                            "humidity_out_of_range_minutes", "humidity_comfort_fraction"], [])


def rate_of_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum absolute temperature change per step."""
    return _feature_subset(spark, data_dir, ["temperature"],
                           ["temp_mean_rate_change", "temp_max_rate_change"], ["temperature"])


def rising_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of light above 10 lux and of sound above 55 dB."""
    return _feature_subset(spark, data_dir, ["light", "sound"],
                           ["light_event_count", "sound_event_count"], ["light", "sound"])


def energy_mean_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy-equivalent sound level per session."""
    return _feature_subset(spark, data_dir, ["sound"], ["sound_leq_db"], [])


def threshold_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every light episode above 10 lux with its start, length and mean level."""
    return series.threshold_episodes(_readings(spark, data_dir))


def series_head_job(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The first ``n`` readings of every session."""
    return series.series_head(_readings(spark, data_dir), n)



def monitor_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 features of bedroom monitor sessions, one of which may span many nights and hold half of all readings."""
    return series.long_session_features(read_table(spark, data_dir, "monitor_readings"))
