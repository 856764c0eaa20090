"""Invented, labelled nights: a balanced session table for training and tests of sleep models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import clip, keyed_normal, keyed_uniform
from sensorframe.operators import augment
from sensorframe.plans import models as model_jobs
from sensorframe.plans.dataset import GLOBAL_SEED, label_sessions
from sensorframe.session import work_path
from sensorframe.sources import export
from sensorframe.sources.export import written
from sensorframe.sources.tables import read_table

NIGHT_MINUTES = 480.0


def loud_events(sessions: DataFrame, seed: int, most: int = 4) -> DataFrame:
    """Up to ``most`` loud moments per session of one or two steps, 20 to 45 dB above the floor."""
    key = F.col("session_index")
    number = F.floor(keyed_uniform(seed, key, "loud_count") * (most + 1)).cast("int")
    events = sessions.select("session_index", number.alias("number")).where("number > 0").withColumn("event", F.explode(F.sequence(F.lit(1), F.col("number"))))

    def draw(name: str) -> Column:
        return keyed_uniform(seed, key, F.col("event"), name)

    return events.select("session_index", F.floor(draw("loud_start") * NIGHT_MINUTES / presets.DT_MINUTES).cast("int").alias("start_step"),
                         (1 + F.floor(2 * draw("loud_length"))).cast("int").alias("n_steps"), (20 + 25 * draw("loud_level")).alias("amplitude"))


def bedroom_series(sessions: DataFrame, params: DataFrame, seed: int) -> DataFrame:
    """Temperature, light, sound and humidity of every session in ``sessions``, every five minutes of a night.

    Temperature and humidity vary around a mean drawn for the session from its stratum, with slow
    waves and, for temperature, heating cycles. Light and sound have a low background and
    events. Every draw depends on ``seed``, session and step alone.
    """
    key, step = F.col("session_index"), F.col("step")
    known = augment.with_stratum_params(sessions, params, ["temp_mean_c", "temp_std_c", "sound_floor_db", "humidity_mean", "humidity_std"])

    def once(name: str, low: float = 0.0, high: float = 1.0) -> Column:
        return low + (high - low) * keyed_uniform(seed, key, name)

    def wave(minutes: Column, name: str) -> Column:
        return F.sin(2 * presets.PI * (F.col("t") / minutes + F.col(name)))

    drawn = known.select(
        "session_index", (F.col("temp_mean_c") + F.col("temp_std_c") * keyed_normal(seed, key, "temperature")).alias("warmth"),
        (F.col("humidity_mean") + F.col("humidity_std") * keyed_normal(seed, key, "humidity")).alias("damp"),
        F.col("sound_floor_db").alias("floor"), once("swing", 0.4, 1.0).alias("swing"), once("cycle", 30.0, 70.0).alias("cycle"),
        once("night_phase").alias("night_phase"), once("cycle_phase").alias("cycle_phase"), once("damp_phase").alias("damp_phase"), once("glow", 0.0, 5.0).alias("glow"))
    night = F.lit(NIGHT_MINUTES)
    steps = augment.time_grid(sessions, duration=NIGHT_MINUTES, interval=presets.DT_MINUTES).join(drawn, "session_index")
    base = written(steps.select(
        "session_index", "step", "t",
        (F.col("warmth") + F.col("swing") * wave(night, "night_phase") + 0.15 * wave(F.col("cycle"), "cycle_phase")
         + 0.03 * keyed_normal(seed, key, step, "temperature")).alias("temperature"),
        (F.col("glow") + 2 * keyed_uniform(seed, key, step, "light")).alias("light"),
        (F.col("floor") + F.abs(2 * keyed_normal(seed, key, step, "sound"))).alias("sound"),
        clip(F.col("damp") + 2 * wave(night, "damp_phase"), 10.0, 95.0).alias("humidity")), "bedroom_base")
    light = augment.overlay_intervals(base, augment.sample_events(sessions, params, seed), "light")
    sound = augment.overlay_intervals(base, loud_events(sessions, seed), "sound")
    at = ["session_index", "step"]
    return (base.drop("light", "sound").join(light.select(*at, F.col("value").alias("light")), at)
            .join(sound.select(*at, clip("value", None, 120.0).alias("sound")), at).select(*at, "t", *presets.CHANNELS))


def synthetic_dataset_build_job(spark: SparkSession, data_dir: str, n: int = 5_000, seed: int = GLOBAL_SEED) -> DataFrame:
    """Invent ``n`` balanced nights, label them with the survey's outcome models, and write them as Parquet, CSV and manifest."""
    params = read_table(spark, data_dir, "stratum_params")
    sessions = written(augment.balanced_strata(spark, params, n).withColumnRenamed("row", "session_index"), "balanced_strata")
    table = label_sessions(bedroom_series(sessions, params, seed), sessions, model_jobs.trained(spark, data_dir)[0], seed)
    paths = export.write_session_table(spark, table, work_path(spark, "synthetic_sessions"))
    return spark.read.parquet(paths["parquet"])
