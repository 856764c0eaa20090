"""Row filters over sensor readings: night hours, quantile trims, plausible ranges.

Per-group thresholds are computed as a small aggregate (one row per group)
and joined back as a broadcast once its row count is known to be small, so the
readings of a hot room are never shuffled together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.operators.joins import lookup
from sensorframe.operators.ranks import percentiles_of_counts, value_counts


def is_night(ts: str | Column = "ts", start: int = presets.NIGHT_START_HOUR,
             end: int = presets.NIGHT_END_HOUR) -> Column:
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return (h >= start) | (h < end)


def night_hours(readings: DataFrame, group: str = "room_id", ts: str = "ts",
                min_rows: int = presets.MIN_NIGHT_ROWS) -> DataFrame:
    """Night rows of groups with more than ``min_rows`` of them; all rows of the others."""
    counts = readings.groupBy(group).agg(F.count_if(is_night(ts)).alias("_n_night"))
    joined = readings.join(lookup(counts), group, "left")
    keep = is_night(ts) | (F.col("_n_night") <= min_rows)
    return joined.filter(keep).select(*readings.columns)


def group_percentiles(df: DataFrame, group: str | Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Percentiles of ``value`` per group, by linear interpolation at p × (n − 1).

    The exact form ranks the distinct values in ranges, so a hot group with
    ever new values is spread over tasks. ``approx`` uses a mergeable sketch
    instead, in one pass.
    """
    groups = [group] if isinstance(group, str) else list(group)
    if not approx:
        return percentiles_of_counts(value_counts(df, groups, value), groups, probs, names)
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(q.alias("_q"))
    return agg.select(*groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def quantile_trim(readings: DataFrame, value: str = "temperature", group: str | Sequence[str] = "room_id",
                  lower: float = 0.05, upper: float = 0.95, approx: bool = False) -> DataFrame:
    """Rows whose value lies within the group's [lower, upper] percentiles, inclusive.

    Rows outside, and rows with a NULL value, are removed, not capped.
    """
    groups = [group] if isinstance(group, str) else list(group)
    bounds = group_percentiles(readings, groups, value, [lower, upper], ["_lo", "_hi"], approx)
    joined = readings.join(lookup(bounds), groups, "inner")
    return joined.filter(F.col(value).between(F.col("_lo"), F.col("_hi"))).select(*readings.columns)


def plausible_range(readings: DataFrame, temp_open: tuple[float, float] = (10.0, 35.0),
                    light_half_open: tuple[float, float] = (0.0, 200.0), temperature: str = "temperature",
                    light: str = "light") -> DataFrame:
    """Rows with temperature strictly inside ``temp_open`` and light in [lo, hi).

    A NULL value fails its test. Plain column predicates, so on stored
    columns they reach the Parquet scan as pushed filters.
    """
    t, lx = F.col(temperature), F.col(light)
    return readings.filter((t > temp_open[0]) & (t < temp_open[1])
                           & (lx >= light_half_open[0]) & (lx < light_half_open[1]))
