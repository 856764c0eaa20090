"""Building, exporting and describing the labelled session table, and the calibration profile."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import safe_corr, stable_seed, uuid_text
from sensorframe.operators import logs, long_spectra, models, series, spectra
from sensorframe.operators.ranks import percentiles_of_counts, value_counts
from sensorframe.plans import models as model_jobs
from sensorframe.plans import survey as survey_jobs
from sensorframe.plans.room import night_hours_filter_job
from sensorframe.plans.sessions import exposure_indices
from sensorframe.plans.signals import THERMOSTAT_ORDER, thermostat_series
from sensorframe.session import work_path
from sensorframe.sources import export, strata
from sensorframe.sources.export import written
from sensorframe.sources.tables import read_table

GLOBAL_SEED = 42


def features_with_series(readings: DataFrame, key: str = "session_index", order: str = "step") -> DataFrame:
    """The 29 features and the packed, rounded channel arrays of every session in one aggregate."""
    clean = series.clean_series(readings, key, order)
    channels = [c for c in presets.CHANNELS if c in clean.columns]
    exprs = series.feature_exprs(channels)
    for c in channels:
        ordered = F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(order, F.col(c).alias("v")))))
        arr = F.transform(ordered, lambda s: F.round(s["v"], 3))
        exprs[f"ts_{c}"] = F.when(F.size(arr) > 0, arr)
    prev = [c for c in ("temperature", "light", "sound") if c in channels]
    return series.reduce_series(clean, exprs, key, order, channels, need_previous=prev)


def label_sessions(readings: DataFrame, known: DataFrame, bundle: models.OutcomeModels,
                   seed: int = GLOBAL_SEED, noise_seed: int | None = None) -> DataFrame:
    """The 44-column labelled session table for sessions with readings and a row of levels in ``known``."""
    levels = known.select("session_index", "season", "age_group", "sensitivity")
    base = written(features_with_series(readings).join(levels, "session_index"), "session_base")
    inputs = exposure_indices(base).withColumn("age", F.col("age_numeric"))
    labels = models.score_labels(bundle, inputs, "session_index", noise_seed)
    table = base.join(labels, "session_index", "inner")
    table = table.withColumn("random_seed", stable_seed(seed, "session_index"))
    table = table.withColumn("session_id", uuid_text("session_index", "random_seed"))
    cols = []
    for c in presets.META_COLUMNS:
        cols.append(F.col(c))
    types = {c: ("bigint" if c.endswith("_minutes") or c.endswith("_count") else "double") for c in presets.FEATURE_COLUMNS}
    for c in presets.FEATURE_COLUMNS:
        cols.append((F.col(c) if c in table.columns else F.lit(None)).cast(types[c]).alias(c))
    cols += [F.col("sleep_efficiency"), F.col("awakenings").cast("int"), F.col("rem_pct"), F.col("deep_pct"),
             F.col("light_pct")]
    for c in presets.SERIES_COLUMNS:
        cols.append((F.col(c) if c in table.columns else F.lit(None)).cast("array<double>").alias(c))
    return table.select(*cols)


def labelled_dataset_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled session table, write it as Parquet, CSV and manifest, and return the Parquet copy."""
    bundle = model_jobs.trained(spark, data_dir)[0]
    known = strata.known_strata(strata.session_strata(read_table(spark, data_dir, "night_strata")))
    table = label_sessions(read_table(spark, data_dir, "night_readings"), known, bundle)
    paths = export.write_session_table(spark, table, work_path(spark, "labelled_sessions"))
    return spark.read.parquet(paths["parquet"])


def session_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session table as header CSV with JSON series cells, check it, and return the rows read back."""
    sessions = read_table(spark, data_dir, "sleep_sessions")
    return export.checked_session_csv(sessions, work_path(spark, "sessions_csv"))


def dataset_manifest_job(spark: SparkSession, data_dir: str, created_on: datetime.date | None = None) -> DataFrame:
    """Describe the session table and write the description as JSON."""
    return export.write_manifest(read_table(spark, data_dir, "sleep_sessions"), work_path(spark, "sleep_sessions"), created_on)


def _day_series(df: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """``df`` with a column ``_series`` that parts each ``key`` by day, which bounds how long a series gets."""
    return df.withColumn("_series", F.concat_ws(" ", F.col(key).cast("string"), F.to_date(ts).cast("string")))


def _log_figures(night: DataFrame) -> list[tuple]:
    """Levels, light events and persistence of night readings as (measure, value, source, n_samples)."""
    counts = value_counts(night.withColumn("all", F.lit(1)), ["all"], "temperature")
    _, low, high = percentiles_of_counts(counts, ["all"], [0.05, 0.95], ["low", "high"]).first() or (1, None, None)
    t = F.when(F.col("temperature").between(F.lit(low), F.lit(high)), F.col("temperature"))
    dim = F.when(F.col("light") < 100, F.col("light"))
    level = night.agg(F.count(t).alias("nt"), F.avg(t), F.stddev_samp(t), F.min(t), F.max(t),
                      F.count(dim).alias("nd"), F.avg(dim), F.stddev_samp(dim)).first()
    before = logs.previous_present(night.select("sensor_id", "ts", "light"), "sensor_id", ["ts", "light"], "light")
    lit, dark = F.col("light") > 10, F.col("_prev") <= 10
    ev = before.agg(F.count(F.lit(1)).alias("rows"), F.count_if(lit).alias("lit"), F.count_if(lit & dark).alias("edges"),
                    F.count_if(lit & F.coalesce(dark, F.lit(True))).alias("events")).first()
    paired = logs.previous_present(night.where("temperature is not null").select("sensor_id", "ts", "temperature"),
                                   "sensor_id", ["ts", "temperature"], "temperature")
    again = paired.agg(safe_corr("_prev", "temperature"), F.count("_prev")).first()
    return [*[(f"night temperature {name}", v, "room_log", level.nt) for name, v in zip(("mean", "std", "min", "max"), level[1:5])],
            ("dim night light mean", level[6], "room_log", level.nd), ("dim night light std", level[7], "room_log", level.nd),
            ("light events per 480 readings", ev.edges / max(1.0, ev.rows / 480), "room_log", ev.rows),
            ("readings per light event", ev.lit / ev.events if ev.events else None, "room_log", ev.events),
            ("temperature correlation with the reading before", again[0], "room_log", again[1])]


def calibration_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the logs and the survey say about real nights: measure, value, source, n_samples.

    A figure that its source cannot support has no value. Periods are medians
    over the days of each sensor or thermostat.
    """
    night = written(night_hours_filter_job(spark, data_dir), "calibration_night")
    rows = _log_figures(night)
    waves = spectra.dominant_frequency(_day_series(night, "sensor_id"), "temperature", "_series", "ts", dt=1.0)
    f = waves.agg(F.median("freq_per_minute"), F.count("freq_per_minute")).first()
    rows.append(("strongest temperature frequency per minute", f[0], "room_log", f[1]))
    heating = _day_series(thermostat_series(read_table(spark, data_dir, "thermostat_log")), "device_id")
    p = long_spectra.dominant_period(heating, "_series", THERMOSTAT_ORDER, "indoor_temp").where("k is not null").agg(
        F.median("period_samples"), F.count("k")).first()
    rows.append(("heating period in minutes", p[0], "thermostat_log", p[1]))
    nights = survey_jobs.survey_table(spark, data_dir)
    size = nights.count()
    outcomes = survey_jobs.outcome_means(nights).first().asDict()
    rows += [(name.replace("_", " "), v, "sleep_survey", size) for name, v in outcomes.items() if isinstance(v, float)]
    rows += [(f"sleep efficiency correlation with {r.column}", r.r, "sleep_survey", size)
             for r in survey_jobs.top_correlates_job(spark, data_dir).orderBy("rank").collect()]
    return spark.createDataFrame([(m, None if v is None else float(v), s, n) for m, v, s, n in rows],
                                 "measure string, value double, source string, n_samples bigint")


def reference_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured figures of real nights, by which made-up or new data can be judged."""
    return calibration_figures(spark, data_dir)

