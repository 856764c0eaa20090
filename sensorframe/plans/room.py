"""Jobs over the room sensor log and the thermostat log.

Every job starts from the raw ``room_log`` of a data folder and parses it
with :func:`sensorframe.sources.room_log.room_readings`, except the profile
jobs, which describe the raw table as it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import nan_to_null
from sensorframe.operators import filters, logs, series
from sensorframe.session import work_path
from sensorframe.sources import room_log
from sensorframe.sources.export import written
from sensorframe.sources.tables import read_table

# DuckDB prelude: the parsed, de-duplicated room readings.
ROOM_READINGS_SQL = """
WITH parsed AS (
  SELECT room_id, sensor_id,
    CAST(coalesce(try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date), '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(trim(date), '%m/%d/%Y %H:%M')) AS TIMESTAMP) AS ts,
    CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS temperature,
    CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS humidity,
    CASE WHEN isnan(Light) THEN NULL ELSE Light END AS light,
    CASE WHEN isnan(CO2) THEN NULL ELSE CO2 END AS co2,
    CASE WHEN isnan(HumidityRatio) THEN NULL ELSE HumidityRatio END AS humidity_ratio,
    Occupancy AS occupancy
  FROM room_log
), readings AS (
  SELECT DISTINCT *, CASE WHEN month(ts) IN (12, 1, 2) THEN 'winter' WHEN month(ts) IN (3, 4, 5) THEN 'spring'
    WHEN month(ts) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season
  FROM parsed WHERE ts IS NOT NULL
)
"""

SENSOR_LOG_INGEST_SQL = ROOM_READINGS_SQL + "SELECT * FROM readings"

NIGHT_READINGS_SQL = ROOM_READINGS_SQL + """
, night AS (
  SELECT r.* FROM readings r JOIN (
    SELECT room_id, count(*) FILTER (WHERE hour(ts) >= 22 OR hour(ts) < 6) AS n FROM readings GROUP BY room_id
  ) c USING (room_id)
  WHERE hour(ts) >= 22 OR hour(ts) < 6 OR c.n <= 50
)
"""

NIGHT_HOURS_FILTER_SQL = NIGHT_READINGS_SQL + "SELECT * FROM night"

QUANTILE_TRIM_SQL = ROOM_READINGS_SQL + """
SELECT r.* FROM readings r JOIN (
  SELECT room_id, quantile_cont(temperature, 0.05) AS lo, quantile_cont(temperature, 0.95) AS hi
  FROM readings WHERE temperature IS NOT NULL GROUP BY room_id
) q USING (room_id)
WHERE r.temperature BETWEEN q.lo AND q.hi
"""

PLAUSIBLE_RANGE_FILTER_SQL = ROOM_READINGS_SQL + """
SELECT * FROM readings WHERE temperature > 10 AND temperature < 35 AND light >= 0 AND light < 200
"""

SENSOR_BASELINE_SQL = NIGHT_READINGS_SQL + """
, q AS (
  SELECT room_id, quantile_cont(temperature, 0.05) AS lo, quantile_cont(temperature, 0.95) AS hi
  FROM night WHERE temperature IS NOT NULL GROUP BY room_id
), t AS (
  SELECT n.room_id, count(*) AS n_temp, avg(temperature) AS temp_mean, stddev_samp(temperature) AS temp_std,
    min(temperature) AS temp_min, max(temperature) AS temp_max
  FROM night n JOIN q USING (room_id) WHERE temperature BETWEEN q.lo AND q.hi GROUP BY n.room_id
), l AS (
  SELECT room_id, count(light) FILTER (WHERE light < 100) AS n_light,
    avg(light) FILTER (WHERE light < 100) AS m, stddev_samp(light) FILTER (WHERE light < 100) AS s
  FROM night GROUP BY room_id
)
SELECT l.room_id, coalesce(t.n_temp, 0)::BIGINT AS n_temp, t.temp_mean, t.temp_std, t.temp_min, t.temp_max,
  l.n_light::BIGINT AS n_light, CASE WHEN l.n_light > 10 THEN l.m END AS light_night_mean,
  CASE WHEN l.n_light > 10 THEN greatest(0.5, l.s) END AS light_night_std
FROM l LEFT JOIN t USING (room_id)
"""

LIGHT_EVENT_RATE_SQL = NIGHT_READINGS_SQL + """
, p AS (
  SELECT sensor_id, light,
    last_value(light IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY ts, room_id, temperature NULLS FIRST,
      humidity NULLS FIRST, light NULLS FIRST, co2 NULLS FIRST, humidity_ratio NULLS FIRST, occupancy NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM night
), a AS (
  SELECT sensor_id, count(*) AS n_rows,
    count(*) FILTER (WHERE light > 10 AND prev IS NOT NULL AND prev <= 10) AS n_edges,
    count(*) FILTER (WHERE light > 10) AS n_above
  FROM p GROUP BY sensor_id
)
SELECT sensor_id, n_rows::BIGINT AS n_rows, n_edges::BIGINT AS n_edges,
  CASE WHEN n_above = 0 THEN 2.0 ELSE least(8.0, greatest(0.5, n_edges / greatest(1.0, n_rows / 480.0))) END AS event_rate
FROM a
"""

LAG_AUTOCORR_SQL = ROOM_READINGS_SQL + """
, p AS (
  SELECT sensor_id, temperature AS x,
    lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, temperature) AS prev
  FROM readings WHERE temperature IS NOT NULL
), a AS (
  SELECT sensor_id, count(*) AS n,
    covar_pop(x, prev) / nullif(stddev_pop(x) FILTER (WHERE prev IS NOT NULL)
      * stddev_pop(prev), 0) AS r
  FROM p GROUP BY sensor_id
)
SELECT sensor_id, n::BIGINT AS n, CASE WHEN n > 2 THEN greatest(-1, least(1, r)) END AS autocorr_lag1,
  CASE WHEN n > 2 THEN least(0.999, greatest(0.8, r)) END AS autocorr_clamped
FROM a
"""

ACF_SQL = ROOM_READINGS_SQL + """
, w AS (
  SELECT sensor_id, temperature AS x, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, temperature) - 1 AS pos
  FROM readings WHERE temperature IS NOT NULL
), h AS (SELECT * FROM w WHERE pos < 3000),
c AS (SELECT sensor_id, pos, x - avg(x) OVER (PARTITION BY sensor_id) AS y, count(*) OVER (PARTITION BY sensor_id) AS n FROM h),
d AS (SELECT sensor_id, sum(y * y) AS den, any_value(n) AS n FROM c GROUP BY sensor_id),
lags AS (SELECT sensor_id, unnest(range(1, least(200, n - 1) + 1)) AS lag, den FROM d WHERE n > 1)
SELECT l.sensor_id, l.lag::INT AS lag, CASE WHEN l.den > 0 THEN sum(a.y * b.y) / l.den END AS acf
FROM lags l JOIN c a ON a.sensor_id = l.sensor_id JOIN c b ON b.sensor_id = l.sensor_id AND b.pos = a.pos + l.lag
GROUP BY l.sensor_id, l.lag, l.den
"""

NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE room_id IS NULL) AS room_id, count(*) FILTER (WHERE sensor_id IS NULL) AS sensor_id,
    count(*) FILTER (WHERE date IS NULL) AS date,
    count(*) FILTER (WHERE Temperature IS NULL OR isnan(Temperature)) AS Temperature,
    count(*) FILTER (WHERE Humidity IS NULL OR isnan(Humidity)) AS Humidity,
    count(*) FILTER (WHERE Light IS NULL OR isnan(Light)) AS Light,
    count(*) FILTER (WHERE CO2 IS NULL OR isnan(CO2)) AS CO2,
    count(*) FILTER (WHERE HumidityRatio IS NULL OR isnan(HumidityRatio)) AS HumidityRatio,
    count(*) FILTER (WHERE Occupancy IS NULL) AS Occupancy
  FROM room_log
), u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME col VALUE null_count)
SELECT col AS "column", null_count::BIGINT AS null_count, round(100.0 * null_count / (SELECT n FROM c), 2) AS null_pct
FROM u WHERE null_count > 0
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_log")


def room_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed room readings (not written)."""
    return room_log.room_readings(_raw(spark, data_dir))


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed room readings, written once for jobs that read them several times."""
    return written(room_readings_job(spark, data_dir), "room_readings")


def sensor_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw room log, write readings and quarantine, and return the written readings."""
    return room_log.ingest_room_log(spark, _raw(spark, data_dir), work_path(spark, "room_log_ingest"))


def night_hours_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time readings per room, or all of a room's readings when it has 50 night rows or fewer."""
    return filters.night_hours(stored_readings(spark, data_dir))


def quantile_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings within their room's 5th to 95th temperature percentile."""
    return filters.quantile_trim(stored_readings(spark, data_dir))


def plausible_range_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with plausible temperature and light.

    The bounds are also applied to the raw columns before parsing, where the
    Parquet scan can skip row groups with them. That is the same selection:
    NULL fails every bound and NaN fails each upper bound.
    """
    raw = _raw(spark, data_dir)
    temp, light = room_log.raw_column(raw, "temperature"), room_log.raw_column(raw, "light")
    if temp and light:
        raw = filters.plausible_range(raw, temperature=temp, light=light)
    return filters.plausible_range(room_log.room_readings(raw))


def sensor_baseline(night: DataFrame) -> DataFrame:
    """Trimmed night temperature statistics and low-light statistics per room."""
    trimmed = filters.quantile_trim(night.filter(F.col("temperature").isNotNull()))
    temp = trimmed.groupBy("room_id").agg(
        F.count("temperature").alias("n_temp"), F.avg("temperature").alias("temp_mean"),
        F.stddev_samp("temperature").alias("temp_std"), F.min("temperature").alias("temp_min"),
        F.max("temperature").alias("temp_max"))
    low = F.when(F.col("light") < 100, F.col("light"))
    light = night.groupBy("room_id").agg(F.count(low).alias("n_light"), F.avg(low).alias("_m"),
                                         F.stddev_samp(low).alias("_s"))
    many = F.col("n_light") > 10
    return (light.join(temp, "room_id", "left")
            .select("room_id", F.coalesce("n_temp", F.lit(0)).cast("bigint").alias("n_temp"), "temp_mean",
                    "temp_std", "temp_min", "temp_max", "n_light",
                    F.when(many, F.col("_m")).alias("light_night_mean"),
                    F.when(many, F.greatest(F.lit(0.5), F.col("_s"))).alias("light_night_std")))


def sensor_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time temperature and low-light baseline of each room."""
    return sensor_baseline(night_hours_filter_job(spark, data_dir))


def light_event_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night light-on events per 480 readings for each sensor."""
    return logs.light_event_rate(night_hours_filter_job(spark, data_dir))


def lag_autocorr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-one autocorrelation of each sensor's temperature."""
    return logs.lag_autocorr(stored_readings(spark, data_dir))


def acf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation function to lag 200 over each sensor's first 3,000 temperatures."""
    return logs.acf(stored_readings(spark, data_dir))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values (NULL, and NaN for floating columns) per column, for columns with any."""
    floating = {n for n, t in df.dtypes if t in ("double", "float")}
    aggs = [F.count_if(F.col(c).isNull() | (F.isnan(c) if c in floating else F.lit(False))).alias(c)
            for c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = counts.unpivot("_rows", list(df.columns), "column", "null_count")
    return (long.filter(F.col("null_count") > 0)
            .select("column", F.col("null_count").cast("bigint"),
                    F.round(F.lit(100.0) * F.col("null_count") / F.col("_rows"), 2).alias("null_pct")))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw room log."""
    return null_profile(_raw(spark, data_dir))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Distinct non-missing values per column, approximate, exact for small counts.

    A HyperLogLog pass estimates every column. Columns whose estimate could
    be under ``exact_below`` get an exact count in a second pass; those are
    low-cardinality, so the map-side de-duplication keeps that pass cheap.
    """
    floating = {n for n, t in df.dtypes if t in ("double", "float")}

    def present(c):
        return nan_to_null(c) if c in floating else F.col(c)

    est = df.agg(*[F.approx_count_distinct(present(c), rsd).alias(c) for c in df.columns]).first().asDict()
    small = [c for c in df.columns if est[c] < exact_below * (1 + 5 * rsd)]
    exact = df.agg(*[F.count_distinct(present(c)).alias(c) for c in small]).first().asDict() if small else {}
    spark = df.sparkSession
    rows = [(c, int(exact.get(c, est[c]))) for c in df.columns]
    return spark.createDataFrame(rows, "column string, n_distinct bigint")


def approx_distinct_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts per column of the raw room log."""
    return approx_distinct_profile(_raw(spark, data_dir))


def approx_room_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Mergeable-sketch temperature percentiles per room; rank error at most n / accuracy."""
    t = F.col("temperature")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = readings.filter(t.isNotNull()).groupBy("room_id").agg(
        F.count(t).alias("n"), F.percentile_approx(t, probs, accuracy).alias("_q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("room_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_room_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature quantiles per room over the whole room log."""
    return approx_room_quantiles(room_readings_job(spark, data_dir))


NIGHT_RANGES = {"temperature": (15.0, 32.0), "light": (0.0, 500.0), "humidity": (0.0, 100.0)}


def room_night_features(readings: DataFrame) -> DataFrame:
    """Session features of every night of every room sensor, from readings at any pace.

    A night runs from 22:00 to before 06:00 and is named after the day it starts.
    Its series has one sample per five minutes, the mean of the plausible
    readings there; ``n_steps`` counts the samples. Nights without any are left out.
    """
    night, steps = ["room_id", "sensor_id", "night_date"], F.hour("ts") * 60 + F.minute("ts") + 120
    plausible = [F.when(F.col(c).between(*bounds), F.col(c)).alias(c) for c, bounds in NIGHT_RANGES.items()]
    rows = readings.where((F.hour("ts") >= 22) | (F.hour("ts") < 6)).select(
        "room_id", "sensor_id", F.to_date(F.col("ts") - F.expr("INTERVAL 6 HOURS")).alias("night_date"),
        F.floor(steps % 1440 / 5).cast("int").alias("step"), *plausible)
    samples = rows.groupBy(*night, "step").agg(*[F.round(F.avg(c), 6).alias(c) for c in NIGHT_RANGES])
    samples = samples.where(F.coalesce(*NIGHT_RANGES).isNotNull())
    exprs = {"n_steps": F.count(F.lit(1)).cast("int")} | series.feature_exprs(list(NIGHT_RANGES))
    return series.reduce_series(samples, exprs, night, "step", list(NIGHT_RANGES), need_previous=["temperature", "light"])


def room_night_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features of every night in the room log, so that real nights compare with labelled sessions."""
    return room_night_features(room_readings_job(spark, data_dir))


def sensor_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing minutes per room sensor and day: series operators take samples as consecutive, so gaps distort them."""
    return logs.sensor_gaps(room_readings_job(spark, data_dir))
