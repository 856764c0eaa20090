"""Tasks get a bounded share of a table, however well it compresses."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorframe.operators import partitions, series
from sensorframe.sources import room_log
from sensorframe.sources.tables import read_table


def test_sessions_are_dealt_to_tasks_of_bounded_size(spark):
    readings = spark.range(600_000).selectExpr("id div 100 AS session_index", "int(id % 100) AS step", "20.0D AS temperature")
    shares = series.clean_series(readings).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert shares.sum() == 600_000 and shares.max() < partitions.TASK_ROWS


def test_scan_of_the_room_log_holds_no_rows_to_find_repeats(spark, sf001):
    plan = room_log.room_readings(read_table(spark, sf001, "room_log"))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "HashAggregate" in above and "HashAggregate" not in below
