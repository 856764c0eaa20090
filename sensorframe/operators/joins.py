"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.session import checkpoint_root


def broadcast_if_small(df: DataFrame, max_rows: int = presets.BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is one pass over a table expected to be small; a larger table
    is left to the planner, which shuffles both sides (or broadcasts after
    all, if adaptive execution measures it small at run time).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def lookup(df: DataFrame, max_rows: int = presets.BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, and marked for broadcast if it is small.

    Meant for thresholds per group: joined that way, the rows they apply to stay
    where they are, however many of them one group holds.
    """
    checkpoint_root(df.sparkSession)
    return broadcast_if_small(df.checkpoint(), max_rows)
