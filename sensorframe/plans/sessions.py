"""Jobs over the labelled session table: profiles, rule checks, validation and series codecs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.operators import profile, regression, validate
from sensorframe.operators.joins import lookup
from sensorframe.operators.ranks import percentiles_of_counts
from sensorframe.operators.series import clean_series
from sensorframe.plans import survey as survey_jobs
from sensorframe.plans.room import room_readings_job
from sensorframe.sources.export import written
from sensorframe.sources.tables import read_table

# DuckDB prelude: one row per session.
SESSIONS_SQL = "WITH s AS (SELECT DISTINCT ON (session_index) * FROM sleep_sessions)\n"

EXPOSURE_INDICES_SQL = SESSIONS_SQL + """
, f AS (
  SELECT session_index,
    CASE sensitivity WHEN 'low' THEN 0.5 WHEN 'normal' THEN 1.0 WHEN 'high' THEN 1.8 ELSE 1.0 END AS sv,
    1 - coalesce(temp_optimal_fraction, 0.7) AS t, least(1, coalesce(light_disruption_score, 0) / 2000) AS l,
    least(1, coalesce(sound_above_55db_minutes, 0) / 120) AS nz, least(0.3, coalesce(humidity_out_of_range_minutes, 0) / 480) AS h,
    coalesce(light_event_count, 0) AS ev,
    CASE age_group WHEN 'young' THEN 26.0 WHEN 'middle' THEN 45.0 WHEN 'senior' THEN 68.0 ELSE 45.0 END AS age
  FROM s
)
SELECT session_index, sv * (0.40 * t + 0.35 * l + 0.20 * nz + 0.05 * h) AS arousal_index,
  sv * (0.08 * ev + 0.4 * l + 0.4 * nz) AS fragmentation_proxy, age AS age_numeric,
  (age < 35)::INT AS age_young, (age >= 35 AND age < 60)::INT AS age_middle, (age >= 60)::INT AS age_senior,
  0.5 AS gender, 0.5 AS fitness_proxy, 3.5 AS exercise, 8.0 AS sleep_duration, 0.0 AS smoking, 0.0 AS caffeine,
  0.0 AS alcohol
FROM f
"""

CATEGORY_COUNTS_SQL = SESSIONS_SQL + """
, levels(field, level, position) AS (VALUES ('season', 'winter', 1), ('season', 'spring', 2), ('season', 'summer', 3),
  ('season', 'fall', 4), ('age_group', 'young', 1), ('age_group', 'middle', 2), ('age_group', 'senior', 3),
  ('sensitivity', 'low', 1), ('sensitivity', 'normal', 2), ('sensitivity', 'high', 3)),
l AS (SELECT 'season' AS field, season AS level FROM s UNION ALL SELECT 'age_group', age_group FROM s
      UNION ALL SELECT 'sensitivity', sensitivity FROM s)
SELECT v.field, v.level, v.position::INT AS position, count(l.level)::BIGINT AS n
FROM levels v LEFT JOIN l ON l.field = v.field AND l.level = v.level GROUP BY ALL
"""

HISTOGRAM_SQL = SESSIONS_SQL + """
, m AS (SELECT min(sleep_efficiency) AS lo, max(sleep_efficiency) AS hi FROM s),
b AS (SELECT unnest(range(1, 26)) AS bin),
c AS (SELECT least(floor((sleep_efficiency - lo) / ((hi - lo) / 25))::INT + 1, 25) AS bin, count(*) AS n
      FROM s, m WHERE sleep_efficiency IS NOT NULL GROUP BY 1)
SELECT b.bin::INT AS bin, lo + (b.bin - 1) * (hi - lo) / 25 AS lower, lo + b.bin * (hi - lo) / 25 AS upper,
  coalesce(c.n, 0)::BIGINT AS n
FROM b CROSS JOIN m LEFT JOIN c USING (bin)
"""

DENSITY_ESTIMATE_SQL = SESSIONS_SQL + """
, v AS (SELECT season, sleep_efficiency AS x FROM s WHERE season IS NOT NULL AND sleep_efficiency IS NOT NULL),
st AS (SELECT season, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
       FROM v GROUP BY season HAVING count(*) >= 2 AND max(x) > min(x)),
g AS (SELECT season, n, h, unnest(range(0, 200)) AS point, lo - 0.5 * (hi - lo) AS start, 2 * (hi - lo) / 199 AS step FROM st)
SELECT g.season, g.point::INT AS point, start + point * step AS x,
  sum(exp(-0.5 * pow((start + point * step - v.x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM g JOIN v USING (season) GROUP BY g.season, g.point, start, step, n, h
"""

BOX_SUMMARY_SQL = SESSIONS_SQL + """
, v AS (SELECT season, sleep_efficiency AS x FROM s WHERE season IS NOT NULL AND sleep_efficiency IS NOT NULL),
q AS (SELECT season, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
      quantile_cont(x, 0.75) AS q3 FROM v GROUP BY season)
SELECT q.season, n::BIGINT AS n, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN v USING (season) GROUP BY ALL
"""

COHORT_FEATURES = ("temp_optimal_fraction", "temp_mean", "light_event_count", "light_disruption_score",
                   "sound_mean_db", "humidity_mean")

COHORT_COMPARE_SQL = SESSIONS_SQL + """
, c AS (SELECT CASE WHEN sleep_efficiency > 0.85 THEN 'optimal' WHEN sleep_efficiency < 0.65 THEN 'poor' END AS cohort, *
        FROM s),
l AS (""" + " UNION ALL ".join(
    f"SELECT cohort, '{f}' AS feature, {f}::DOUBLE AS v FROM c WHERE cohort IS NOT NULL" for f in COHORT_FEATURES) + """)
SELECT cohort, feature, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM s) AS share, avg(v) AS mean,
  stddev_samp(v) AS std
FROM l GROUP BY cohort, feature
"""

TREND_FEATURES = ("temp_optimal_fraction", "light_event_count", "sound_mean_db", "humidity_comfort_fraction")

TREND_LINE_SQL = SESSIONS_SQL + """
, l AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f}::DOUBLE AS x, sleep_efficiency AS y FROM s WHERE sleep_efficiency IS NOT NULL"
    for f in TREND_FEATURES) + """)
SELECT feature, regr_slope(y, coalesce(x, 0)) AS slope, regr_intercept(y, coalesce(x, 0)) AS intercept,
  CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) FILTER (WHERE x IS NOT NULL) > 0
    THEN greatest(-1, least(1, corr(x, y))) END AS r
FROM l GROUP BY feature
"""

REPRESENTATIVE_BANDS = {"good": (0.88, 0.99), "average": (0.74, 0.82), "poor": (0.50, 0.63)}

REPRESENTATIVE_ROWS_SQL = SESSIONS_SQL + """
, b(band, lo, hi) AS (VALUES ('good', 0.88, 0.99), ('average', 0.74, 0.82), ('poor', 0.50, 0.63))
SELECT band, arg_min(session_index, (abs(sleep_efficiency - (lo + hi) / 2), session_index)) AS session_index,
  arg_min(sleep_efficiency, (abs(sleep_efficiency - (lo + hi) / 2), session_index)) AS sleep_efficiency
FROM b JOIN s ON sleep_efficiency BETWEEN lo AND hi GROUP BY band
"""

CONDITIONAL_MEAN_CHECKS_SQL = SESSIONS_SQL + """
SELECT 'efficiency_good_temperature' AS name, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 10 THEN avg(sleep_efficiency) END AS actual, 0.78 AS threshold,
  CASE WHEN count(*) >= 10 THEN avg(sleep_efficiency) >= 0.78 END AS passed
FROM s WHERE temp_optimal_fraction > 0.8
UNION ALL
SELECT 'efficiency_many_light_events', count(*)::BIGINT, CASE WHEN count(*) >= 10 THEN avg(sleep_efficiency) END, 0.72,
  CASE WHEN count(*) >= 10 THEN avg(sleep_efficiency) <= 0.72 END
FROM s WHERE light_event_count > 4
"""

GROUP_ORDER_CHECKS_SQL = SESSIONS_SQL + """
SELECT 'age_awakenings_order' AS name, count(*) FILTER (WHERE age_group = 'senior')::BIGINT AS n_high,
  count(*) FILTER (WHERE age_group = 'young')::BIGINT AS n_low,
  CASE WHEN n_high >= 10 AND n_low >= 10 THEN avg(awakenings) FILTER (WHERE age_group = 'senior')
    - avg(awakenings) FILTER (WHERE age_group = 'young') END AS actual,
  CASE WHEN n_high >= 10 AND n_low >= 10 THEN actual > 0 END AS passed
FROM s
UNION ALL
SELECT 'season_temperature_order', count(*) FILTER (WHERE season = 'summer')::BIGINT,
  count(*) FILTER (WHERE season = 'winter')::BIGINT,
  CASE WHEN count(*) FILTER (WHERE season = 'summer') >= 10 AND count(*) FILTER (WHERE season = 'winter') >= 10
    THEN avg(temp_mean) FILTER (WHERE season = 'summer') - avg(temp_mean) FILTER (WHERE season = 'winter') END,
  CASE WHEN count(*) FILTER (WHERE season = 'summer') >= 10 AND count(*) FILTER (WHERE season = 'winter') >= 10
    THEN avg(temp_mean) FILTER (WHERE season = 'summer') - avg(temp_mean) FILTER (WHERE season = 'winter') > 0 END
FROM s
"""

STAGE_SUM_CHECK_SQL = SESSIONS_SQL + """
SELECT count(*)::BIGINT AS n, max(abs(rem_pct + deep_pct + light_pct - 100)) AS max_abs_error, 1.0 AS threshold,
  CASE WHEN count(*) > 0 THEN max(abs(rem_pct + deep_pct + light_pct - 100)) <= 1 END AS passed
FROM s WHERE rem_pct IS NOT NULL AND deep_pct IS NOT NULL AND light_pct IS NOT NULL
"""

SERIES_JSON_EXPLODE_SQL = SESSIONS_SQL + """
, g AS (SELECT session_index, ts_temperature, ts_light, ts_sound, ts_humidity,
          unnest(range(0, greatest(coalesce(len(ts_temperature), 0), coalesce(len(ts_light), 0),
            coalesce(len(ts_sound), 0), coalesce(len(ts_humidity), 0)))) AS j FROM s)
SELECT session_index, j::INT AS step, 5.0 * j AS t, ts_temperature[j + 1] AS temperature, ts_light[j + 1] AS light,
  ts_sound[j + 1] AS sound, ts_humidity[j + 1] AS humidity
FROM g
"""

SERIES_JSON_ENCODE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (session_index, step) session_index, step,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(light) THEN NULL ELSE light END AS light,
    CASE WHEN isnan(sound) THEN NULL ELSE sound END AS sound,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity
  FROM night_readings
)
SELECT session_index,
  list(round(temperature, 3) ORDER BY step) FILTER (WHERE temperature IS NOT NULL) AS ts_temperature,
  list(round(light, 3) ORDER BY step) FILTER (WHERE light IS NOT NULL) AS ts_light,
  list(round(sound, 3) ORDER BY step) FILTER (WHERE sound IS NOT NULL) AS ts_sound,
  list(round(humidity, 3) ORDER BY step) FILTER (WHERE humidity IS NOT NULL) AS ts_humidity
FROM r GROUP BY session_index
"""


def sessions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table with repeated rows counted once (one row per session_index)."""
    return read_table(spark, data_dir, "sleep_sessions").dropDuplicates(["session_index"])


def exposure_indices(sessions: DataFrame) -> DataFrame:
    """Map session environment features and strata onto the survey model's inputs.

    Discomfort shares for temperature, light, noise and humidity are capped,
    weighted and scaled by the sensitivity level; the age group sets a
    typical age; inputs the bedroom cannot observe take fixed values.
    """
    def num(c, default=0.0):
        return F.coalesce(F.col(c).cast("double"), F.lit(default)) if c in sessions.columns else F.lit(default)

    s = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in presets.SENSITIVITY_WEIGHT.items() for x in kv]),
                                F.col("sensitivity")), F.lit(1.0))
    t = F.lit(1.0) - num("temp_optimal_fraction", 0.7)
    light = F.least(F.lit(1.0), num("light_disruption_score") / 2000.0)
    noise = F.least(F.lit(1.0), num("sound_above_55db_minutes") / 120.0)
    humid = F.least(F.lit(0.3), num("humidity_out_of_range_minutes") / 480.0)
    age = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in presets.AGE_OF_GROUP.items() for x in kv]),
                                  F.col("age_group")), F.lit(45.0))
    return sessions.select(
        "session_index",
        (s * (0.40 * t + 0.35 * light + 0.20 * noise + 0.05 * humid)).alias("arousal_index"),
        (s * (0.08 * num("light_event_count") + 0.4 * light + 0.4 * noise)).alias("fragmentation_proxy"),
        age.alias("age_numeric"), (age < 35).cast("int").alias("age_young"),
        ((age >= 35) & (age < 60)).cast("int").alias("age_middle"), (age >= 60).cast("int").alias("age_senior"),
        F.lit(0.5).alias("gender"), F.lit(0.5).alias("fitness_proxy"), F.lit(3.5).alias("exercise"),
        F.lit(8.0).alias("sleep_duration"), F.lit(0.0).alias("smoking"), F.lit(0.0).alias("caffeine"),
        F.lit(0.0).alias("alcohol"))


def exposure_indices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-model inputs derived from every session's environment features and strata."""
    return exposure_indices(sessions_table(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric session columns."""
    df = sessions_table(spark, data_dir)
    return profile.correlation_matrix(df, profile._numeric(df, ("session_index", "random_seed")))


LEVELS = {"season": presets.SEASONS, "age_group": presets.AGE_GROUPS, "sensitivity": presets.SENSITIVITIES}


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per strata level, in level order."""
    return profile.category_counts(sessions_table(spark, data_dir), LEVELS)


def histogram_job(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Equal-width histogram of session sleep efficiency."""
    return profile.histogram(sessions_table(spark, data_dir), "sleep_efficiency", bins)


def density_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of sleep efficiency per season."""
    return profile.density_estimate(sessions_table(spark, data_dir), "season", "sleep_efficiency")


def box_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of sleep efficiency per season."""
    return profile.box_summary(sessions_table(spark, data_dir), "season", "sleep_efficiency")


def cohort_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High- and low-efficiency cohorts compared on six environment features."""
    eff = F.col("sleep_efficiency")
    return profile.cohort_compare(sessions_table(spark, data_dir), "sleep_efficiency",
                                  {"optimal": eff > 0.85, "poor": eff < 0.65}, COHORT_FEATURES)


def trend_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of sleep efficiency against four environment features."""
    return profile.trend_line(sessions_table(spark, data_dir), "sleep_efficiency", TREND_FEATURES)


def representative_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session nearest the middle of each efficiency band."""
    return profile.representative_rows(sessions_table(spark, data_dir), "session_index", "sleep_efficiency",
                                       REPRESENTATIVE_BANDS)


def conditional_mean_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency rule checks for in-band temperature and frequent light events."""
    return validate.conditional_mean_checks(sessions_table(spark, data_dir))


def deep_awakenings_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule check that the deep-sleep share falls as awakenings rise."""
    return validate.deep_awakenings_correlation(sessions_table(spark, data_dir))


def group_order_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule checks on age-group awakenings and seasonal temperature order."""
    return validate.group_order_checks(sessions_table(spark, data_dir))


def stage_sum_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule check that the three stage shares add up to 100."""
    return validate.stage_sum_check(sessions_table(spark, data_dir))


def explode_series(sessions: DataFrame, key: str = "session_index", dt: float = presets.DT_MINUTES) -> DataFrame:
    """One row per session and position of its packed channel arrays; shorter arrays give NULL."""
    arrays = [c for c in presets.SERIES_COLUMNS if c in sessions.columns]
    longest = F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in arrays])
    df = sessions.select(key, *arrays).withColumn("_len", longest).filter(F.col("_len") > 0)
    df = df.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("_len") - 1)))
    return df.select(key, F.col("step").cast("int"), (F.col("step") * float(dt)).alias("t"),
                     *[F.try_element_at(c, F.col("step") + 1).alias(c[3:]) for c in arrays])


def series_json_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table's packed series back in row form, one row per session and step."""
    return explode_series(sessions_table(spark, data_dir))


def pack_series(readings: DataFrame, key: str = "session_index", order: str = "step", digits: int = 3) -> DataFrame:
    """Each channel's present samples in step order, rounded, as one array per session.

    Sessions are bounded (a night is a few hundred steps), so each array is
    built from one session's rows inside a single task.
    """
    df = clean_series(readings, key, order)
    channels = [c for c in presets.CHANNELS if c in df.columns]
    aggs = []
    for c in channels:
        ordered = F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(order, F.col(c).alias("v")))))
        arr = F.transform(ordered, lambda s: F.round(s["v"], digits))
        aggs.append(F.when(F.size(arr) > 0, arr).alias(f"ts_{c}"))
    return df.groupBy(key).agg(*aggs)


def series_json_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's channels as JSON array text at three decimals."""
    packed = pack_series(read_table(spark, data_dir, "night_readings"))
    return packed.select("session_index", *[F.to_json(c).alias(c) for c in presets.SERIES_COLUMNS if c in packed.columns])


# The three distribution pairs tested against real data: synthetic column, real source.
KS_PAIRS = ("ks_temperature", "ks_light", "ks_efficiency")


def tested_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value occurs in the sessions and in the real data they are tested against.

    Real temperatures count between their own 1st and 99th percentile, real light below 100 lux.
    """
    sessions, survey = sessions_table(spark, data_dir), survey_jobs.survey_table(spark, data_dir)
    light = F.when((F.col("light") >= 0) & (F.col("light") < 100), F.col("light"))
    sides = [(sessions, False, ("temp_mean", "light_mean", "sleep_efficiency")),
             (room_readings_job(spark, data_dir).withColumn("light", light), True, ("temperature", "light")),
             (survey, True, (None, None, "sleep_efficiency"))]
    rows = [df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).cast("double").alias("v"))
                                          for name, c in zip(KS_PAIRS, columns) if c])).alias("s"), F.lit(is_real).alias("is_real"))
            for df, is_real, columns in sides]
    counts = validate.sample_counts(reduce(DataFrame.unionByName, rows).select("s.*", "is_real"))
    real = counts.where((F.col("name") == KS_PAIRS[0]) & (F.col("n_real") > 0)).select("name", "v", F.col("n_real").alias("n"))
    bounds = lookup(percentiles_of_counts(real, ["name"], [0.01, 0.99], ["low", "high"]))
    outside = F.coalesce(~F.col("v").between(F.col("low"), F.col("high")), F.lit(False))
    return counts.join(bounds, "name", "left").select("name", "v", "n_synthetic", F.when(outside, 0).otherwise(F.col("n_real")).alias("n_real"))


def ks_two_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS tests of session features against real sensor and survey values."""
    return validate.ks_two_sample(tested_samples(spark, data_dir), KS_PAIRS)


def compare_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, skewness and kurtosis of each tested feature, synthetic and real."""
    return validate.compare_moments(tested_samples(spark, data_dir))


CANDIDATE_PREDICTORS = ("temp_mean", "temp_optimal_fraction", "light_event_count", "light_disruption_score")


def utility_gate(sessions: DataFrame, survey: DataFrame, factor: float = 1.2, seed: int = 42,
                 test_fraction: float = 0.2) -> DataFrame:
    """Compare an in-sample OLS on session features with an OLS fitted on real survey data.

    The baseline is trained on a keyed 80 % of the survey and scored on the
    rest; the candidate must reach an RMSE within ``factor`` of it.
    """
    spark = sessions.sparkSession
    schema = "baseline_rmse double, candidate_rmse double, limit double, n_real bigint, n_features int, passed boolean"
    predictors = [c for c in CANDIDATE_PREDICTORS if c in sessions.columns]
    real = survey.filter(F.col("sleep_efficiency").isNotNull())
    base_cols = [c for c in profile._numeric(real, ("id", "sleep_efficiency"))]
    real = survey_jobs.holdout_split(real.select("id", "sleep_efficiency", *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in base_cols]), "id", test_fraction, seed)
    n_real = real.count()
    if len(predictors) < 2 or n_real == 0:
        return spark.createDataFrame([(None, None, None, n_real, len(predictors), None)], schema)
    base = regression.ols_fit(real.filter(~F.col("is_test")), "sleep_efficiency", base_cols)
    test = real.filter(F.col("is_test"))
    e = F.col("sleep_efficiency") - regression.predict_linear(base)
    baseline_rmse = test.agg(F.sqrt(F.avg(e * e))).first()[0]
    cand_df = sessions.select("sleep_efficiency", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                    for c in predictors]).filter(F.col("sleep_efficiency").isNotNull())
    cand = regression.ols_fit(cand_df, "sleep_efficiency", predictors)
    ec = F.col("sleep_efficiency") - regression.predict_linear(cand)
    candidate_rmse = cand_df.agg(F.sqrt(F.avg(ec * ec))).first()[0]
    limit = factor * baseline_rmse if baseline_rmse is not None else None
    passed = None if limit is None or candidate_rmse is None else bool(candidate_rmse <= limit)
    return spark.createDataFrame([(baseline_rmse, candidate_rmse, limit, n_real, len(predictors), passed)], schema)


def utility_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utility gate: session-feature OLS against a survey-trained OLS."""
    return utility_gate(sessions_table(spark, data_dir), survey_jobs.survey_table(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check in one table (tier, name, actual, threshold, n, passed) plus the overall score."""
    sessions = sessions_table(spark, data_dir)
    names = spark.createDataFrame([(n,) for n in KS_PAIRS], "test string")
    tests = validate.ks_two_sample(tested_samples(spark, data_dir), KS_PAIRS)
    ks = names.join(tests, F.col("test") == F.col("name"), "left").select(
        F.lit(1).alias("tier"), F.col("test").alias("name"), F.col("p_value").alias("actual"), F.lit(0.05).alias("threshold"),
        F.coalesce(F.col("n_synthetic") + F.col("n_real"), F.lit(0)).alias("n"), "passed")
    gate = utility_gate(sessions, survey_jobs.survey_table(spark, data_dir)).select(
        F.lit(2).alias("tier"), F.lit("utility_gate").alias("name"), F.col("candidate_rmse").alias("actual"),
        F.col("limit").alias("threshold"), F.col("n_real").alias("n"), "passed")
    cond = validate.conditional_mean_checks(sessions).select(
        F.lit(3).alias("tier"), "name", "actual", "threshold", "n", "passed")
    corr = validate.deep_awakenings_correlation(sessions).select(
        F.lit(3).alias("tier"), F.lit("deep_awakenings_correlation").alias("name"), F.col("r").alias("actual"),
        "threshold", "n", "passed")
    stage = validate.stage_sum_check(sessions).select(
        F.lit(3).alias("tier"), F.lit("stage_sum").alias("name"), F.col("max_abs_error").alias("actual"),
        "threshold", "n", "passed")
    order = validate.group_order_checks(sessions).select(
        F.lit(3).alias("tier"), "name", "actual", F.lit(0.0).alias("threshold"),
        (F.col("n_high") + F.col("n_low")).alias("n"), "passed")
    checks = ks
    for part in (gate, cond, corr, stage, order):
        checks = checks.unionByName(part)
    checks = checks.select(F.col("tier").cast("int"), "name", F.col("actual").cast("double"),
                           F.col("threshold").cast("double"), F.col("n").cast("bigint"), F.col("passed").cast("boolean"))
    return validate.scorecard(checks)


def dataset_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checks of the session table with their overall score, and return the written report."""
    return written(validation_report(spark, data_dir), "validation_report")


def season_outcome_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and quartiles of sleep efficiency and awakenings per season."""
    figures = profile.describe(sessions_table(spark, data_dir), ["sleep_efficiency", "awakenings"], ["season"])
    return figures.withColumnRenamed("column", "outcome")
