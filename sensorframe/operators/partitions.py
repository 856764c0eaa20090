"""Dealing rows to tasks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS = 500_000


def dealt(df: DataFrame, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` partitioned by ``keys``, with about ``task_rows`` rows per partition at most.

    Steps that follow by the same keys need no other shuffle, and their memory
    does not grow with the table. Rows equal in all keys stay together. Small
    tables are left to adaptive execution.
    """
    rows = df.count()
    if rows <= task_rows:
        return df.repartition(*keys)
    return df.repartition(max(math.ceil(rows / task_rows), df.sparkSession.sparkContext.defaultParallelism), *keys)
