"""Low-pass filtering of series too long for one task.

What a sample adds to the output of a recursive filter shrinks by a fixed factor
per step. A block of a series that also holds enough of its neighbours' samples
therefore gives the same output as the whole series, up to rounding.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sensorframe import presets
from sensorframe.functions.columns import nan_to_null
from sensorframe.operators.joins import lookup
from sensorframe.operators.spectra import filtfilt_batch, lowpass_sections

SERIES_AT_ONCE = 500


def filter_memory(sos: np.ndarray) -> int:
    """Number of samples after which the response of the filter has shrunk below rounding (e^-40)."""
    radius = max(abs(pole) for section in sos for pole in np.roots(section[3:]))
    return math.ceil(40 / -math.log(radius))


def numbered_present(readings: DataFrame, channel: str, key: str, order: str, block: int) -> DataFrame:
    """(key, order, channel, pos): present samples, repeats once, with their place in the series from 0.

    Samples are numbered within ranges of ``block`` steps and moved on by the
    number of samples before the range, so no task sorts a whole series.
    """
    ranged = [key, "_range"]
    rows = readings.select(key, order, nan_to_null(channel).alias(channel), F.floor(F.col(order) / block).alias("_range"))
    rows = rows.repartition(*ranged).dropDuplicates([*ranged, order]).where(F.col(channel).isNotNull())
    sizes = rows.groupBy(*ranged).agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = lookup(sizes.select(*ranged, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*ranged).orderBy(order)) - 1
    return rows.withColumn("_within", within).join(starts, ranged).select(
        key, order, channel, (F.col("_start") + F.col("_within")).alias("pos"))


def long_lowpass_filter(readings: DataFrame, channel: str = "temperature", key: str = "session_index", order: str = "step",
                        dt: float = presets.DT_MINUTES, cutoff: float = 1.0 / 30.0, filter_order: int = 4,
                        block: int = 2000) -> DataFrame:
    """The result of :func:`~sensorframe.operators.spectra.lowpass_filter` for series of any length.

    A series is filtered in blocks of ``block`` samples, or more if the filter
    remembers more. Samples near the edge of a block are also sent to the next one.
    """
    sos, padlen = lowpass_sections(dt, cutoff, filter_order)
    shared = filter_memory(sos) + padlen
    block = max(block, 2 * shared)

    @pandas_udf(ArrayType(DoubleType()))
    def filtered(x: pd.Series) -> pd.Series:
        arrays = [np.asarray(a, dtype=float) for a in x]
        parts = [filtfilt_batch(arrays[i:i + SERIES_AT_ONCE], sos, padlen) for i in range(0, len(arrays), SERIES_AT_ONCE)]
        return pd.Series([a for part in parts for a in part], dtype=object)

    home, place = F.floor(F.col("pos") / block), F.col("pos") % block
    visits = F.array_compact(F.array(home, F.when((place < shared) & (home > 0), home - 1), F.when(place >= block - shared, home + 1)))
    sent = numbered_present(readings, channel, key, order, block).withColumn("_block", F.explode(visits))
    packed = sent.groupBy(key, "_block").agg(F.array_sort(F.collect_list(F.struct("pos", order, channel))).alias("_s"))
    out = packed.select(key, "_block", F.arrays_zip("_s", filtered(F.transform("_s", lambda s: s[channel])).alias("filtered")).alias("_z"))
    return out.select(key, "_block", F.explode("_z").alias("r")).where(F.floor(F.col("r._s.pos") / block) == F.col("_block")).select(
        key, F.col(f"r._s.{order}").alias(order), F.col(f"r._s.{channel}").alias(channel), "r.filtered")
