"""Heating and cooling runs of thermostats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.logs import last_known, previous_present
from sensorframe.sources.export import written

RUN_MODES = ("heat", "cool")


def _minutes(start: Column, end: Column) -> Column:
    """Whole minutes from one timestamp without zone to another."""
    days = F.datediff(end, start).cast("long")
    return days * 1440 + (F.hour(end) - F.hour(start)) * 60 + F.minute(end) - F.minute(start)


def heating_cycles(minutes: DataFrame, longest_gap: int = 20, cycle_range: tuple[int, int] = (20, 120)) -> DataFrame:
    """One row per run of minutes in one mode, heat or cool: its length, the time to the next, the change in temperature.

    ``minutes`` has one row per device and minute; rows without mode are left out. Gaps of
    ``longest_gap`` minutes or more part the log, as a whole cycle may be missing there. A cycle lasts to
    the next run of the same mode in the same part. It is unknown for the run that opens a part,
    for the last one, and outside ``cycle_range``. Rows are compared and summed up within days; only runs are
    ordered over a whole part.
    """
    known = minutes.where("hvac_mode IS NOT NULL").select("device_id", "minute", F.struct("minute", "hvac_mode", "indoor_temp").alias("row"))
    rows = previous_present(known, "device_id", ["minute"], "row", "minute", keep_bucket=True)
    opens = F.col("_prev").isNull() | (_minutes(F.col("_prev.minute"), F.col("minute")) >= longest_gap)
    begins = opens | (F.col("_prev.hvac_mode") != F.col("row.hvac_mode"))
    today = Window.partitionBy("device_id", "_bucket").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    marked = rows.select("device_id", "minute", "row.hvac_mode", "row.indoor_temp", F.when(opens, F.col("minute")).alias("part"),
                         F.last(F.when(begins, F.col("minute")), ignorenulls=True).over(today).alias("start_minute"))
    when = F.when(F.col("indoor_temp").isNotNull(), F.col("minute"))
    # What a day holds of each run; the first may have begun on an earlier day.
    pieces = marked.groupBy("device_id", F.to_date("minute").alias("day"), "start_minute", "hvac_mode").agg(
        F.min("minute").alias("minute"), F.max("minute").alias("end_minute"), F.min("part").alias("part"),
        F.min(when).alias("first_at"), F.min_by("indoor_temp", when).alias("first_temp"),
        F.max(when).alias("last_at"), F.max_by("indoor_temp", when).alias("last_temp"))
    placed = last_known(written(pieces.drop("day"), "heating_runs"), "device_id", ["minute"], ["part", "start_minute"])
    runs = placed.where(F.col("hvac_mode").isin(*RUN_MODES)).groupBy("device_id", "part", "start_minute", "hvac_mode").agg(
        F.max("end_minute").alias("end_minute"),
        (F.max_by("last_temp", "last_at") - F.min_by("first_temp", "first_at")).alias("temp_change"))
    following = F.lead("start_minute").over(Window.partitionBy("device_id", "part", "hvac_mode").orderBy("start_minute"))
    cycle = _minutes(F.col("start_minute"), F.col("next"))
    fits = (F.col("start_minute") != F.col("part")) & cycle.between(*cycle_range)
    return runs.withColumn("next", following).select(
        "device_id", "start_minute", "end_minute", "hvac_mode", (_minutes(F.col("start_minute"), F.col("end_minute")) + 1).alias("run_minutes"),
        F.when(fits, cycle).alias("cycle_minutes"), "temp_change")
