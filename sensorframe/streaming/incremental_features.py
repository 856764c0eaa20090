"""Keep per-session features current while readings arrive.

Readings are read as a file stream. Each micro-batch is appended to a
readings store partitioned by (bucket, batch), where bucket is a hash of the
session key; then the features of every bucket the batch touched are
recomputed from the store and written over those bucket partitions of the
feature table. Features depend on a session's whole series (spreads, edges,
rates), so recomputing a session from its stored rows is exact, and a late or
repeated row simply changes, or leaves unchanged, its session's row.

Restart safety: the stream's checkpoint records which files each batch held.
A batch replayed after a stop rewrites the same (bucket, batch) partitions
and the same bucket partitions of the feature table, so the final table is
that of an uninterrupted run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.series import session_features

BUCKET = "_bucket"


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, features: str,
                 key: str = "session_index", buckets: int = 64) -> None:
    """Append one micro-batch to the store and rewrite the affected feature buckets."""
    rows = batch.withColumn(BUCKET, bucket_of(key, buckets)).withColumn("_batch", F.lit(int(batch_id)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET, "_batch").parquet(store))
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(store).filter(F.col(BUCKET).isin(touched)).drop("_batch", BUCKET)
    feats = session_features(stored, key).withColumn(BUCKET, bucket_of(key, buckets))
    (feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(features))


def start_incremental_features(spark: SparkSession, source: DataFrame, work_dir: str, key: str = "session_index",
                               buckets: int = 64, available_now: bool = True):
    """Start the streaming upsert from a streaming DataFrame of readings; returns the query."""
    store = os.path.join(work_dir, "readings_store")
    features = os.path.join(work_dir, "session_features")
    checkpoint = os.path.join(work_dir, "checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, store, features, key, buckets)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_features(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current feature table, one row per session."""
    return spark.read.parquet(os.path.join(work_dir, "session_features")).drop(BUCKET)


def readings_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream of readings."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
