"""Ranks, percentiles and running sums over the distinct values of large groups.

Rows are first counted per value. The counts are then dealt to tasks by ranges of
values, and each range starts from the totals of the ranges before it. No task holds
a whole group, even if one group has most of the rows and all its values differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.joins import lookup
from sensorframe.sources.export import written


def value_counts(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """(groups, v, n): how often each value occurs in each group; missing values are left out."""
    present = rows.where(F.col(value).isNotNull())
    return present.groupBy(*groups, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def with_running_sums(counts: DataFrame, groups: Sequence[str], columns: Sequence[str] = ("n",)) -> DataFrame:
    """``counts`` with, for each of ``columns``, its sum over smaller values of ``v`` (before_*) and over the group (all_*).

    A value occurs once per group.
    """
    ranges = written(counts.repartitionByRange(*groups, "v").withColumn("_range", F.spark_partition_id()), "value_ranges")
    totals = ranges.groupBy(*groups, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = lookup(totals.select(*groups, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in columns],
                                  *[F.sum(c).over(group).alias(f"all_{c}") for c in columns]))
    smaller = Window.partitionBy(*groups, "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"before_{c}": F.coalesce(F.sum(c).over(smaller), F.lit(0)) for c in columns}
    placed = ranges.withColumns(sums).join(starts, [*groups, "_range"])
    return placed.withColumns({f"before_{c}": F.col(f"before_{c}") + F.col(f"_start_{c}") for c in columns}).drop(
        "_range", *[f"_start_{c}" for c in columns])


def percentiles_of_counts(counts: DataFrame, groups: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """(groups, names): exact percentiles of values that occur ``n`` times, linear between neighbours at p * (n - 1)."""
    placed = with_running_sums(counts, groups)

    def at(rank):
        return F.max(F.when((F.col("before_n") <= rank) & (rank < F.col("before_n") + F.col("n")), F.col("v")))

    found, out = [], []
    for p, name in zip(probs, names, strict=True):
        place = F.lit(float(p)) * (F.col("all_n") - 1)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}"),
                  F.max(place - F.floor(place)).alias(f"_part_{name}")]
        low, high, part = (F.col(f"_{x}_{name}") for x in ("low", "high", "part"))
        out.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return placed.groupBy(*groups).agg(*found).select(*groups, *out)
