"""Jobs over the sleep survey: typing, model inputs, calibration outcomes and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import keyed_uniform
from sensorframe.operators import profile
from sensorframe.operators.labels import normalize_shares
from sensorframe.sources import survey
from sensorframe.sources.export import written
from sensorframe.sources.tables import read_table

# DuckDB prelude: the typed survey, one row per id.
SURVEY_SQL = """
WITH s0 AS (SELECT DISTINCT ON (id) * FROM sleep_survey),
s AS (
  SELECT id, age,
    CASE lower(trim(gender, ' \t\n\r')) WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS gender,
    CASE lower(trim(smoking_status, ' \t\n\r')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS smoking,
    CAST(coalesce(try_strptime(trim(bedtime), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(bedtime), '%Y-%m-%d %H:%M'),
      try_strptime(trim(bedtime), '%Y/%m/%d %H:%M:%S')) AS TIMESTAMP) AS bedtime,
    CAST(coalesce(try_strptime(trim(wakeup_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(wakeup_time), '%Y-%m-%d %H:%M'),
      try_strptime(trim(wakeup_time), '%Y/%m/%d %H:%M:%S')) AS TIMESTAMP) AS wakeup,
    sleep_duration, sleep_efficiency, rem_sleep_percentage AS rem_pct, deep_sleep_percentage AS deep_pct,
    light_sleep_percentage AS light_pct, awakenings, caffeine_consumption AS caffeine,
    alcohol_consumption AS alcohol, exercise_frequency AS exercise
  FROM s0
), survey AS (
  SELECT id, age, gender, smoking, bedtime, wakeup,
    CASE WHEN month(bedtime) IN (12, 1, 2) THEN 'winter' WHEN month(bedtime) IN (3, 4, 5) THEN 'spring'
      WHEN month(bedtime) IN (6, 7, 8) THEN 'summer' WHEN bedtime IS NOT NULL THEN 'fall' END AS season,
    sleep_duration, sleep_efficiency, rem_pct, deep_pct, light_pct, awakenings, caffeine, alcohol, exercise
  FROM s
)
"""

SURVEY_INGEST_SQL = SURVEY_SQL + "SELECT * FROM survey"

SURVEY_MODEL_INPUTS_SQL = SURVEY_SQL + """
SELECT id, coalesce(caffeine, 0) / 200 + 0.5 * coalesce(smoking, 0) AS arousal_index,
  coalesce(alcohol, 0) / 5 AS fragmentation_proxy, coalesce(exercise, 3) / 7 AS fitness_proxy,
  coalesce(age, 35) AS age_numeric, (coalesce(age, 35) < 35)::INT AS age_young,
  (coalesce(age, 35) >= 35 AND coalesce(age, 35) < 60)::INT AS age_middle, (coalesce(age, 35) >= 60)::INT AS age_senior
FROM survey
"""

SURVEY_MEDIAN_IMPUTE_SQL = SURVEY_SQL + """
, k AS (SELECT * FROM survey WHERE sleep_efficiency IS NOT NULL AND awakenings IS NOT NULL
        AND rem_pct IS NOT NULL AND deep_pct IS NOT NULL),
m AS (SELECT median(age) a, median(gender) g, median(smoking) s, median(sleep_duration) d, median(caffeine) c,
        median(alcohol) al, median(exercise) e FROM k)
SELECT id, coalesce(age, a) AS age, coalesce(gender, g)::DOUBLE AS gender, coalesce(smoking, s)::DOUBLE AS smoking,
  coalesce(sleep_duration, d) AS sleep_duration, coalesce(caffeine, c) AS caffeine, coalesce(alcohol, al) AS alcohol,
  coalesce(exercise, e) AS exercise, sleep_efficiency, awakenings, rem_pct, deep_pct
FROM k, m
"""

STAGE_SHARE_NORMALIZE_SQL = SURVEY_SQL + """
, c AS (SELECT id, least(40, greatest(5, rem_pct)) AS rem, least(80, greatest(5, deep_pct)) AS deep
        FROM survey WHERE rem_pct IS NOT NULL AND deep_pct IS NOT NULL),
t AS (SELECT id, rem, deep, rem + deep + greatest(5, 100 - rem - deep) AS total FROM c),
r AS (SELECT id, round_even(rem * 100 / total, 1) AS rem_pct, round_even(deep * 100 / total, 1) AS deep_pct FROM t)
SELECT id, rem_pct, deep_pct, 100 - rem_pct - deep_pct AS light_pct FROM r
"""

SURVEY_OUTCOME_MEANS_SQL = SURVEY_SQL + """
SELECT count(*)::BIGINT AS n_rows, coalesce(avg(sleep_efficiency), 0.79) AS sleep_efficiency_mean,
  coalesce(stddev_samp(sleep_efficiency), 0.10) AS sleep_efficiency_std, coalesce(avg(awakenings), 1.8) AS awakenings_mean,
  coalesce(avg(rem_pct), 22) AS rem_pct_mean, coalesce(avg(deep_pct), 18) AS deep_pct_mean,
  coalesce(avg(light_pct), 60) AS light_pct_mean
FROM survey
"""

DISTINCT_PROFILE_SQL = """
WITH l AS (
  UNPIVOT (SELECT id::DOUBLE AS id, age, sleep_duration, sleep_efficiency, rem_sleep_percentage, deep_sleep_percentage,
    light_sleep_percentage, awakenings, caffeine_consumption, alcohol_consumption, exercise_frequency FROM sleep_survey)
  ON COLUMNS(*) INTO NAME col VALUE v
)
SELECT col AS "column", count(DISTINCT v)::BIGINT AS n_distinct FROM l WHERE NOT isnan(v)
GROUP BY col HAVING count(DISTINCT v) > 5
"""

# Numeric columns of the typed survey, in table order, as profiled below.
SURVEY_NUMERIC = ("age", "gender", "smoking", "sleep_duration", "sleep_efficiency", "rem_pct", "deep_pct",
                  "light_pct", "awakenings", "caffeine", "alcohol", "exercise")

_SURVEY_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS col, {c}::DOUBLE AS v, sleep_efficiency AS y FROM survey" for c in SURVEY_NUMERIC)

DESCRIBE_COLUMNS_SQL = SURVEY_SQL + f"""
, l AS ({_SURVEY_LONG})
SELECT col AS "column", count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY col
"""

TOP_CORRELATES_SQL = SURVEY_SQL + f"""
, l AS ({_SURVEY_LONG}), r AS (
  SELECT col, covar_pop(v, y) / nullif(stddev_pop(v) FILTER (WHERE y IS NOT NULL) * stddev_pop(y) FILTER (WHERE v IS NOT NULL), 0) AS r
  FROM l GROUP BY col
)
SELECT row_number() OVER (ORDER BY abs(r) DESC, col)::INT AS rank, col AS "column", greatest(-1, least(1, r)) AS r
FROM r WHERE r IS NOT NULL QUALIFY rank <= 10
"""


def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.survey_nights(read_table(spark, data_dir, "sleep_survey"))


def survey_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed survey, one row per id, and return the written table."""
    return written(survey_table(spark, data_dir), "survey_nights")


def model_inputs(nights: DataFrame) -> DataFrame:
    """Lifestyle proxies and age bands derived from the typed survey."""
    age = F.coalesce(F.col("age"), F.lit(35.0))
    return nights.withColumns({
        "arousal_index": F.coalesce("caffeine", F.lit(0.0)) / 200.0 + 0.5 * F.coalesce("smoking", F.lit(0)),
        "fragmentation_proxy": F.coalesce("alcohol", F.lit(0.0)) / 5.0,
        "fitness_proxy": F.coalesce("exercise", F.lit(3.0)) / 7.0,
        "age_numeric": age,
        "age_young": (age < 35).cast("int"),
        "age_middle": ((age >= 35) & (age < 60)).cast("int"),
        "age_senior": (age >= 60).cast("int"),
    })


def survey_model_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey's derived model inputs, keyed by id."""
    return model_inputs(survey_table(spark, data_dir)).select(
        "id", "arousal_index", "fragmentation_proxy", "fitness_proxy", "age_numeric", "age_young", "age_middle",
        "age_senior")


def median_impute(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill NULLs with each column's exact median (mean of the middle two for an even count).

    The medians come from one aggregate and are applied as literals.
    """
    row = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns]).first().asDict()
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(row[c]).cast("double")) for c in columns})
    return filled, row


SURVEY_IMPUTE_INPUTS = ["age", "gender", "smoking", "sleep_duration", "caffeine", "alcohol", "exercise"]


def complete_outcomes(nights: DataFrame, targets=presets.TARGETS) -> DataFrame:
    return nights.na.drop(subset=list(targets))


def survey_median_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with all outcomes, missing inputs filled with column medians."""
    kept = complete_outcomes(survey_table(spark, data_dir))
    filled, _ = median_impute(kept, SURVEY_IMPUTE_INPUTS)
    return filled.select("id", *SURVEY_IMPUTE_INPUTS, "sleep_efficiency", "awakenings", "rem_pct", "deep_pct")


def stage_share_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped and rescaled REM, deep and light shares per survey night."""
    df = survey_table(spark, data_dir).filter(F.col("rem_pct").isNotNull() & F.col("deep_pct").isNotNull())
    return normalize_shares(df.select("id", "rem_pct", "deep_pct"))


def outcome_means(nights: DataFrame) -> DataFrame:
    """Calibration outcome levels, each falling back to its default when the column is empty."""
    d = presets.OUTCOME_DEFAULTS
    return nights.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.avg("sleep_efficiency"), F.lit(d["sleep_efficiency_mean"])).alias("sleep_efficiency_mean"),
        F.coalesce(F.stddev_samp("sleep_efficiency"), F.lit(d["sleep_efficiency_std"])).alias("sleep_efficiency_std"),
        F.coalesce(F.avg("awakenings"), F.lit(d["awakenings_mean"])).alias("awakenings_mean"),
        F.coalesce(F.avg("rem_pct"), F.lit(d["rem_pct_mean"])).alias("rem_pct_mean"),
        F.coalesce(F.avg("deep_pct"), F.lit(d["deep_pct_mean"])).alias("deep_pct_mean"),
        F.coalesce(F.avg("light_pct"), F.lit(d["light_pct_mean"])).alias("light_pct_mean"))


def survey_outcome_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey outcome levels for calibration."""
    return outcome_means(survey_table(spark, data_dir))


def distinct_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per numeric column of the raw survey, kept above five."""
    raw = read_table(spark, data_dir, "sleep_survey")
    return profile.distinct_profile(raw)


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and quartiles of each numeric survey column."""
    nights = survey_table(spark, data_dir)
    return profile.describe(nights, survey.numeric_columns(nights))


def top_correlates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten survey columns most correlated with sleep efficiency."""
    nights = survey_table(spark, data_dir)
    return profile.top_correlates(nights, "sleep_efficiency", survey.numeric_columns(nights))


def holdout_split(df: DataFrame, key: str = "id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Flag each row as test with probability ``test_fraction``, from a keyed uniform of (seed, key)."""
    return df.withColumn("is_test", keyed_uniform(seed, F.col(key), "holdout") < test_fraction)


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded train/test split of the survey nights."""
    return holdout_split(survey_table(spark, data_dir)).select("id", "is_test")
