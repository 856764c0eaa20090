"""Thermostat log ingest: one clean reading per device and minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import level_or_null, nan_to_null

HVAC_MODES = ("heat", "cool", "idle", "off")
MISSING_TEMPERATURE = -99.0


def nearest_minute(ts: Column) -> Column:
    """The whole minute nearest to a timestamp without zone, 30 seconds upwards."""
    later = ts + F.make_dt_interval(secs=F.lit(30))
    return later - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), later))


def thermostat_minutes(raw: DataFrame) -> DataFrame:
    """One row per device and minute that occurs in the log.

    Devices report some seconds early or late, repeat rows and mark missing
    temperatures by −99. Each column takes its latest value within the minute, the
    largest of several at one time, and is NULL where there is none.
    """
    indoor = nan_to_null("indoor_temp")
    clean = raw.select(
        "device_id", "ts", nearest_minute(F.col("ts")).alias("minute"),
        F.when(indoor != MISSING_TEMPERATURE, indoor).alias("indoor_temp"), nan_to_null("outdoor_temp").alias("outdoor_temp"),
        nan_to_null("setpoint_temp").alias("setpoint_temp"), level_or_null("hvac_mode", HVAC_MODES).alias("hvac_mode"),
        nan_to_null("relative_humidity").alias("relative_humidity"))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("ts", c))).alias(c) for c in clean.columns[3:]]
    return clean.groupBy("device_id", "minute").agg(*latest)
