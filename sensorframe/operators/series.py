"""Per-series features of keyed, ordered readings.

Readings are in row form: one row per (key, order) with one double column per
channel. Every feature of every channel comes from a single window pass (the
previous present sample of each channel) followed by a single aggregate, and
both run on one hash partitioning by the key, so the whole reduction costs
one exchange of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import nan_to_null
from sensorframe.operators.partitions import dealt


def clean_series(readings: DataFrame, key: str = "session_index", order: str = "step",
                 channels: Sequence[str] = presets.CHANNELS, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (key, order) with NaN turned into NULL.

    Rows equal in (key, order) are copies, so any one of them is kept. The
    data is hash-partitioned by ``key`` once; the de-duplication, the windows
    and the aggregates that follow all reuse that partitioning.
    """
    present = [c for c in channels if c in readings.columns]
    cols = [F.col(key), F.col(order)] + [F.col(c) for c in extra] + [nan_to_null(c).alias(c) for c in present]
    return dealt(readings.select(*cols), key).dropDuplicates([key, order])


def order_window(key: str | Sequence[str], order: str | Sequence[str]):
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def with_previous(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                  channels: Sequence[str]) -> DataFrame:
    """Add ``_prev_<c>``: the last present sample of ``c`` before each row."""
    w = order_window(key, order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({f"_prev_{c}": F.last(c, ignorenulls=True).over(w) for c in channels})


def _present(c: str) -> Column:
    return F.count(c) > 0


def _when_present(c: str, expr: Column) -> Column:
    return F.when(_present(c), expr)


def minutes_above(c: str, threshold: float, dt: float) -> Column:
    return _when_present(c, (F.count_if(F.col(c) > threshold) * int(dt)).cast("bigint"))


def minutes_below(c: str, threshold: float, dt: float) -> Column:
    return _when_present(c, (F.count_if(F.col(c) < threshold) * int(dt)).cast("bigint"))


def minutes_outside(c: str, band: tuple[float, float], dt: float) -> Column:
    v = F.col(c)
    return _when_present(c, (F.count_if((v < band[0]) | (v > band[1])) * int(dt)).cast("bigint"))


def fraction_inside(c: str, band: tuple[float, float]) -> Column:
    v = F.col(c)
    return _when_present(c, F.count_if(v.between(band[0], band[1])) / F.count(c))


def rate_of_change(c: str) -> tuple[Column, Column]:
    """Mean and max absolute step-to-step change; 0 for a single sample."""
    d = F.abs(F.col(c) - F.col(f"_prev_{c}"))
    return (_when_present(c, F.coalesce(F.avg(d), F.lit(0.0))),
            _when_present(c, F.coalesce(F.max(d), F.lit(0.0))))


def rising_edges(c: str, threshold: float, count_leading: bool = True) -> Column:
    """Entries into ``c > threshold``; with ``count_leading`` a series starting above counts."""
    on = F.col(c) > threshold
    prev = F.col(f"_prev_{c}")
    if count_leading:
        edge = on & ~F.coalesce(prev > threshold, F.lit(False))
    else:
        edge = on & prev.isNotNull() & (prev <= threshold)
    return _when_present(c, F.count_if(edge))


def exposure_score(c: str, threshold: float, dt: float) -> Column:
    """dt × the sum of samples above the threshold: Σ episode mean × episode minutes."""
    return _when_present(c, F.coalesce(F.sum(F.when(F.col(c) > threshold, F.col(c))), F.lit(0.0)) * float(dt))


def energy_mean_level(c: str) -> Column:
    """Energy-equivalent level: 10·log10(mean(10^(v/10)) + 1e-12)."""
    return F.lit(10.0) * F.log10(F.avg(F.pow(F.lit(10.0), F.col(c) / 10.0)) + F.lit(1e-12))


def feature_exprs(channels: Sequence[str], dt: float = presets.DT_MINUTES,
                  temp_band: tuple[float, float] = presets.TEMP_BAND,
                  humidity_band: tuple[float, float] = presets.HUMIDITY_BAND,
                  light_threshold: float = presets.LIGHT_THRESHOLD_LUX,
                  sound_threshold: float = presets.SOUND_THRESHOLD_DB) -> dict[str, Column]:
    """The session feature columns of the channels present, in table order."""
    out: dict[str, Column] = {}
    if "temperature" in channels:
        c = "temperature"
        mean_rate, max_rate = rate_of_change(c)
        out.update({
            "temp_mean": F.avg(c), "temp_std": F.stddev_pop(c), "temp_min": F.min(c), "temp_max": F.max(c),
            "temp_range": F.max(c) - F.min(c),
            "temp_above_21_minutes": minutes_above(c, temp_band[1], dt),
            "temp_below_18_minutes": minutes_below(c, temp_band[0], dt),
            "temp_optimal_fraction": fraction_inside(c, temp_band),
            "temp_mean_rate_change": mean_rate, "temp_max_rate_change": max_rate,
        })
    if "light" in channels:
        c = "light"
        out.update({
            "light_mean": F.avg(c), "light_std": F.stddev_pop(c), "light_max": F.max(c),
            "light_peak_lux": F.max(c),
            "light_event_count": rising_edges(c, light_threshold),
            "light_total_exposure_minutes": minutes_above(c, light_threshold, dt),
            "light_disruption_score": exposure_score(c, light_threshold, dt),
        })
    if "sound" in channels:
        c = "sound"
        out.update({
            "sound_mean_db": F.avg(c), "sound_std_db": F.stddev_pop(c), "sound_max_db": F.max(c),
            "sound_above_55db_minutes": minutes_above(c, sound_threshold, dt),
            "sound_event_count": rising_edges(c, sound_threshold),
            "sound_leq_db": energy_mean_level(c),
        })
    if "humidity" in channels:
        c = "humidity"
        out.update({
            "humidity_mean": F.avg(c), "humidity_std": F.stddev_pop(c), "humidity_min": F.min(c),
            "humidity_max": F.max(c),
            "humidity_out_of_range_minutes": minutes_outside(c, humidity_band, dt),
            "humidity_comfort_fraction": fraction_inside(c, humidity_band),
        })
    return out


def any_present(channels: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in channels:
        total = total + F.count(c)
    return total > 0


def reduce_series(clean: DataFrame, exprs: dict[str, Column], key: str = "session_index",
                  order: str = "step", channels: Sequence[str] | None = None,
                  need_previous: Sequence[str] = ()) -> DataFrame:
    """Aggregate named expressions per key, keeping keys with any present sample."""
    channels = [c for c in (channels or presets.CHANNELS) if c in clean.columns]
    df = with_previous(clean, key, order, need_previous) if need_previous else clean
    agg = df.groupBy(key).agg(*[e.alias(n) for n, e in exprs.items()], any_present(channels).alias("_any"))
    return agg.filter("_any").drop("_any")


def session_features(readings: DataFrame, key: str = "session_index", order: str = "step",
                     dt: float = presets.DT_MINUTES, clean: bool = True) -> DataFrame:
    """The 29 environment features per session.

    An absent channel column adds no feature columns; a channel with no
    present sample in a session gives NULL in all of its columns.
    """
    df = clean_series(readings, key, order) if clean else readings
    channels = [c for c in presets.CHANNELS if c in df.columns]
    exprs = feature_exprs(channels, dt)
    prev = [c for c in ("temperature", "light", "sound") if c in channels]
    return reduce_series(df, exprs, key, order, channels, need_previous=prev)


def long_session_features(readings: DataFrame, key: str = "session_index", order: str = "step",
                          dt: float = presets.DT_MINUTES, bucket_steps: int = 2000) -> DataFrame:
    """The features of :func:`session_features` for sessions of any length.

    Windows run inside buckets of ``bucket_steps`` steps, and each bucket starts
    from the last present samples of the buckets before it. A session that holds
    half of all readings is so spread over many tasks, and counts as one series.
    """
    channels = [c for c in presets.CHANNELS if c in readings.columns]
    bucket = [key, "_bucket"]
    rows = readings.select(key, order, F.floor(F.col(order) / bucket_steps).alias("_bucket"),
                           *[nan_to_null(c).alias(c) for c in channels])
    rows = rows.repartition(*bucket).dropDuplicates([*bucket, order])
    before = [c for c in ("temperature", "light", "sound") if c in channels]
    ends = rows.groupBy(*bucket).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}") for c in before])
    earlier = order_window(key, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*bucket, *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in before])
    df = with_previous(rows, bucket, order, before).join(carried, bucket)
    df = df.withColumns({f"_prev_{c}": F.coalesce(f"_prev_{c}", f"_carry_{c}") for c in before})
    return reduce_series(df, feature_exprs(channels, dt), key, order, channels)


def series_stats(readings: DataFrame, key: str = "session_index", order: str = "step") -> DataFrame:
    """Count, mean, population std, min, max and range per key and channel (long form)."""
    df = clean_series(readings, key, order)
    channels = [c for c in presets.CHANNELS if c in df.columns]
    aggs = []
    for c in channels:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = df.groupBy(key).agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in channels)
    long = wide.selectExpr(key, f"stack({len(channels)}, {stacked}) as (channel, n, mean, std, min, max)")
    return (long.filter(F.col("n") > 0)
            .withColumn("range", F.col("max") - F.col("min"))
            .select(key, "channel", F.col("n").cast("bigint"), "mean", "std", "min", "max", "range"))


def threshold_episodes(readings: DataFrame, channel: str = "light",
                       threshold: float = presets.LIGHT_THRESHOLD_LUX, key: str = "session_index",
                       order: str = "step", dt: float = presets.DT_MINUTES) -> DataFrame:
    """Every maximal run of present samples above the threshold, numbered in order.

    The run number is the running count of rising edges (gaps and islands); a
    NULL sample neither ends nor extends a run, and a run open at the end counts.
    """
    df = clean_series(readings, key, order, channels=[channel])
    df = with_previous(df, key, order, [channel])
    on = F.col(channel) > threshold
    edge = on & ~F.coalesce(F.col(f"_prev_{channel}") > threshold, F.lit(False))
    w = order_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = df.withColumn("_run", F.sum(edge.cast("int")).over(w)).filter(on)
    return (runs.groupBy(key, "_run")
            .agg(F.min(order).alias("start_step"), F.max(order).alias("end_step"),
                 F.count(F.lit(1)).alias("n_samples"), F.avg(channel).alias("mean_level"))
            .select(key, F.col("_run").cast("int").alias("episode"), F.col("start_step").cast("int"),
                    F.col("end_step").cast("int"), "n_samples",
                    (F.col("n_samples") * int(dt)).cast("bigint").alias("duration_minutes"), "mean_level"))


def series_head(readings: DataFrame, n: int = 12, key: str = "session_index", order: str = "step") -> DataFrame:
    """The ``n`` smallest steps of every key (all of them if fewer)."""
    df = clean_series(readings, key, order)
    w = order_window(key, order)
    channels = [c for c in presets.CHANNELS if c in df.columns]
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .select(key, order, *channels))
