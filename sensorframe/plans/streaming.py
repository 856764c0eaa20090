"""The streaming feature upsert as a job over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorframe.session import work_path
from sensorframe.sources.tables import read_table
from sensorframe.streaming import incremental_features as inc


def session_features_incremental_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the folder's night readings into an upserted session feature table and return it.

    Progress is kept in ``work``: called again with the same folder, the job goes
    on where it stopped. Without one it starts from the beginning in a new folder.
    """
    schema = read_table(spark, data_dir, "night_readings").schema
    # As a pattern the path may name one file or a folder of part files, on any storage.
    source = inc.readings_stream(spark, os.path.join(data_dir, "night_readings.parque[t]"), schema)
    work = work or work_path(spark, "incremental_features")
    inc.start_incremental_features(spark, source, work).awaitTermination()
    return inc.read_features(spark, work)
