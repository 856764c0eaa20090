"""The best rows of every group, merged from what many tasks have found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_SLOTS = 64


def top_rows(found: DataFrame, key: str, order: list[Column], tie: str, k: int) -> DataFrame:
    """The first ``k`` rows of each ``key`` by ``order``, numbered from 1 in the column ``rank``.

    The rows of a key are first ranked in MERGE_SLOTS parts, dealt by the column
    ``tie``, so that a key which every task has rows for is not sorted in one task.
    """
    part = Window.partitionBy(key, "slot").orderBy(*order)
    best = (found.withColumn("slot", F.pmod(F.xxhash64(tie), F.lit(MERGE_SLOTS)))
            .withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k).drop("slot", "rank"))
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)
