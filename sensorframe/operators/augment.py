"""Table augmentation: strata schedules, keyed random columns, grids, signals and events.

Every random draw is a keyed uniform of (seed, key, column name, draw), so a
table comes out the same whatever its row order or partitioning. Parameter
tables (one row per stratum) are small and are broadcast once their size is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sensorframe import presets
from sensorframe.functions.columns import clip, keyed_exponential, keyed_normal, keyed_uniform
from sensorframe.operators.joins import broadcast_if_small

STRATUM_KEYS = ("season", "age_group", "sensitivity")


def _ordered_levels(params: DataFrame, column: str, order: Sequence[str]) -> list[str]:
    present = {r[0] for r in params.select(column).distinct().collect()}
    return [lv for lv in order if lv in present] + sorted(present - set(order))


def balanced_strata(spark, params: DataFrame, n: int) -> DataFrame:
    """n rows in equal season blocks, cycling age × sensitivity combinations inside each block.

    With b = n // 4, row r < 4b gets season r // b and combination (r mod b) mod 9;
    a leftover row gets season r mod 4 and combination r mod 9. No shuffle.
    """
    seasons = _ordered_levels(params, "season", presets.SEASONS)
    ages = _ordered_levels(params, "age_group", presets.AGE_GROUPS)
    sens = _ordered_levels(params, "sensitivity", presets.SENSITIVITIES)
    combos = [(a, s) for a in ages for s in sens]
    ns, nc = len(seasons), len(combos)
    b = n // ns if ns else 0
    row = F.col("id")
    in_block = row < F.lit(ns * b)
    season_idx = F.when(in_block, F.floor(row / F.lit(max(b, 1)))).otherwise(F.pmod(row, F.lit(ns)))
    combo_idx = F.when(in_block, F.pmod(F.pmod(row, F.lit(max(b, 1))), F.lit(nc))).otherwise(F.pmod(row, F.lit(nc)))
    season_arr = F.array(*[F.lit(s) for s in seasons])
    age_arr = F.array(*[F.lit(a) for a, _ in combos])
    sens_arr = F.array(*[F.lit(s) for _, s in combos])
    return spark.range(n).select(row.alias("row"), F.element_at(season_arr, season_idx.cast("int") + 1).alias("season"),
                                 F.element_at(age_arr, combo_idx.cast("int") + 1).alias("age_group"),
                                 F.element_at(sens_arr, combo_idx.cast("int") + 1).alias("sensitivity"))


def with_stratum_params(strata: DataFrame, params: DataFrame, columns: Sequence[str],
                        default: dict[str, str] = presets.DEFAULT_STRATUM) -> DataFrame:
    """Attach per-stratum parameters; unknown or missing strata take the default stratum's row."""
    cond = [default[k] for k in STRATUM_KEYS]
    fallback = params.filter((F.col("season") == cond[0]) & (F.col("age_group") == cond[1])
                             & (F.col("sensitivity") == cond[2])).select(*columns).first()
    if fallback is None:
        raise ValueError("the parameter table has no row for the default stratum")
    picked = params.select(*STRATUM_KEYS, *[F.col(c).alias(f"_p_{c}") for c in columns])
    joined = strata.join(broadcast_if_small(picked), list(STRATUM_KEYS), "left")
    return joined.withColumns({c: F.coalesce(F.col(f"_p_{c}"), F.lit(fallback[c])) for c in columns}) \
        .drop(*[f"_p_{c}" for c in columns])


def random_columns(strata: DataFrame, params: DataFrame, seed: int = 42, key: str = "session_index") -> DataFrame:
    """temp_offset ~ Normal(temp_mean_c, temp_std_c) clipped to [10, 35]; light_events_expected ~ Exp(light_event_rate)."""
    df = with_stratum_params(strata, params, ["temp_mean_c", "temp_std_c", "light_event_rate"])
    temp = F.col("temp_mean_c") + F.col("temp_std_c") * keyed_normal(seed, F.col(key), "temp_offset")
    light = keyed_exponential(seed, F.col("light_event_rate"), F.col(key), "light_events_expected")
    return df.select(key, clip(temp, 10.0, 35.0).alias("temp_offset"), light.alias("light_events_expected"))


def time_grid(keys: DataFrame, key: str = "session_index", duration: float = 480.0, interval: float = 5.0) -> DataFrame:
    """Steps 0 … ceil(duration/interval) − 1 per key, with t = step × interval."""
    k = int(math.ceil(duration / interval)) if duration > 0 else 0
    if k <= 0:
        return keys.select(key, F.lit(0).alias("step"), F.lit(0.0).alias("t")).limit(0)
    grid = keys.select(key).distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return grid.select(key, F.col("step").cast("int"), (F.col("step") * float(interval)).alias("t")) \
        .filter(F.col("t") < duration)


def periodic(t: Column, shape: str, amplitude: float, period: float, phase: float = 0.0) -> Column:
    """A sine, a falling sawtooth A·(1 − frac(t/P)) or a square wave A·sign(sin(·))."""
    angle = F.lit(2 * math.pi) * t / period + phase
    if shape == "sine":
        return amplitude * F.sin(angle)
    if shape == "sawtooth":
        ratio = t / period
        return amplitude * (F.lit(1.0) - (ratio - F.floor(ratio)))
    if shape == "square":
        return amplitude * F.signum(F.sin(angle))
    raise ValueError(f"unknown shape {shape!r}")


def add_periodic(readings: DataFrame, column: str = "temperature", shape: str = "sine", amplitude: float = 1.0,
                 period: float = 60.0, phase: float = 0.0, key: str = "session_index", order: str = "step",
                 dt: float = presets.DT_MINUTES) -> DataFrame:
    """base plus a periodic wave of t = dt × step."""
    from sensorframe.operators.series import clean_series
    df = clean_series(readings, key, order, channels=[column])
    t = F.col(order) * float(dt)
    return df.select(key, order, F.col(column).alias("base"),
                     (F.col(column) + periodic(t, shape, amplitude, period, phase)).alias("value"))


@pandas_udf(ArrayType(DoubleType()))
def pink_from_phases(phases: pd.Series, n: pd.Series) -> pd.Series:
    """Inverse real FFT of bins k = 0 … n//2 with amplitude 1/√(k+1) and the given phases, standardised."""
    out = []
    for ph, count in zip(phases, n):
        count = int(count)
        ph = np.asarray(ph, dtype=float)
        amp = 1.0 / np.sqrt(np.arange(1, len(ph) + 1, dtype=float))
        x = np.fft.irfft(amp * np.exp(1j * ph), n=count)
        x = x - x.mean()
        sd = x.std()
        out.append(x / sd if sd > 1e-10 else x)
    return pd.Series(out)


def add_noise(readings: DataFrame, kind: str = "white", seed: int = 42, key: str = "session_index",
              order: str = "step") -> DataFrame:
    """Reproducible noise per (key, order): white N(0, 1), or 1/f noise standardised per key."""
    steps = readings.select(key, order).dropDuplicates([key, order])
    if kind == "white":
        return steps.select(key, order, keyed_normal(seed, F.col(key), F.col(order), "white").alias("noise"))
    if kind != "pink":
        raise ValueError(f"unknown noise kind {kind!r}")
    packed = steps.groupBy(key).agg(F.array_sort(F.collect_list(order)).alias("_steps"))
    packed = packed.withColumn("_n", F.size("_steps"))
    phases = F.transform(F.sequence(F.lit(0), F.floor(F.col("_n") / 2).cast("int")),
                         lambda k: F.lit(2 * math.pi) * keyed_uniform(seed, F.col(key), k, "pink"))
    noisy = packed.select(key, "_steps", pink_from_phases(phases, F.col("_n")).alias("_noise"))
    return noisy.select(key, F.explode(F.arrays_zip(F.col("_steps").alias(order), F.col("_noise").alias("noise")))
                        .alias("z")).select(key, F.col(f"z.{order}").alias(order), "z.noise")


def poisson_draw(u: Column, lam: Column, max_terms: Column) -> Column:
    """Inverse Poisson CDF: the smallest k with P(X ≤ k) ≥ u.

    Probabilities are carried as logarithms, as ``exp(-lam)`` is 0 for large rates.
    The search also ends where a term beyond the mean no longer changes the sum.
    """
    init = F.struct(F.lit(0).alias("k"), (-lam).alias("log_pmf"), F.exp(-lam).alias("cdf"), (F.exp(-lam) >= u).alias("done"))

    def step(acc, i):
        log_pmf = acc["log_pmf"] + F.log(lam) - F.log(i + 1)
        cdf = acc["cdf"] + F.exp(log_pmf)
        done = (cdf >= u) | ((i >= lam) & (cdf == acc["cdf"]))
        return F.when(acc["done"], acc).otherwise(
            F.struct((i + 1).alias("k"), log_pmf.alias("log_pmf"), cdf.alias("cdf"), done.alias("done")))

    return F.aggregate(F.sequence(F.lit(0), max_terms), init, step)["k"]


def sample_events(strata: DataFrame, params: DataFrame, seed: int = 42, key: str = "session_index",
                  n_steps_total: int = 96, dt: float = presets.DT_MINUTES,
                  amplitude_range: tuple[float, float] = (20.0, 300.0)) -> DataFrame:
    """Poisson(rate × multiplier) light events per key with uniform start, exponential length and amplitude."""
    df = with_stratum_params(strata, params, ["light_event_rate", "sensitivity_multiplier", "light_event_minutes"])
    lam = F.col("light_event_rate") * F.col("sensitivity_multiplier")
    limit = (F.ceil(lam + 40 * F.sqrt(lam)) + 40).cast("int")
    counted = df.select(key, "light_event_minutes",
                        poisson_draw(keyed_uniform(seed, F.col(key), "event_count"), lam, limit).alias("_count"))
    events = counted.filter(F.col("_count") > 0).withColumn("event", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    start = F.floor(keyed_uniform(seed, F.col(key), F.col("event"), "start_step") * n_steps_total).cast("int")
    duration = keyed_exponential(seed, F.col("light_event_minutes"), F.col(key), F.col("event"), "duration")
    n_steps = F.greatest(F.lit(1), F.floor(duration / float(dt)).cast("int"))
    lo, hi = amplitude_range
    amp = F.lit(lo) + (hi - lo) * keyed_uniform(seed, F.col(key), F.col("event"), "amplitude")
    return events.select(key, F.col("event").cast("int"), start.alias("start_step"), n_steps.alias("n_steps"),
                         amp.alias("amplitude"))


def _rectangles(base: DataFrame, events: DataFrame, key: str, order: str) -> DataFrame:
    """``base`` with ``added``, the summed amplitude of the events that cover each step.

    An event is two changes, one where it starts and one after its end, and a step's sum is that of
    the changes up to it. Where no event is open it is exactly 0.
    """
    size = F.col("amplitude")
    changes = events.where("n_steps > 0").select(key, F.inline(F.array(
        F.struct(F.col("start_step").alias(order), size.alias("_change"), F.lit(1).alias("_opened")),
        F.struct((F.col("start_step") + F.col("n_steps")).alias(order), (-size).alias("_change"), F.lit(-1).alias("_opened")))))
    both = base.withColumn("_is_base", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    upto = Window.partitionBy(key).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    added = F.when(F.coalesce(F.sum("_opened").over(upto), F.lit(0)) > 0, F.sum("_change").over(upto)).otherwise(0.0)
    return both.withColumn("added", added).where("_is_base").drop("_is_base", "_change", "_opened")


def _largest_pulse(base: DataFrame, events: DataFrame, tau: float, key: str, order: str) -> DataFrame:
    """``base`` with ``added``, the largest of the decaying pulses at each step; a pulse lasts 4 * ``tau`` steps."""
    steps = F.sequence(F.col("start_step"), F.col("start_step") + int(math.ceil(4 * tau)) - 1)
    pulse = F.col("amplitude") * F.exp(-(F.col(order) - F.col("start_step")) / float(tau))
    largest = events.withColumn(order, F.explode(steps)).groupBy(key, order).agg(F.greatest(F.max(pulse), F.lit(0.0)).alias("_largest"))
    return base.join(largest, [key, order], "left").withColumn("added", F.coalesce("_largest", F.lit(0.0))).drop("_largest")


def overlay_intervals(readings: DataFrame, events: DataFrame, column: str = "light", mode: str = "rectangle",
                      tau: float = 3.0, key: str = "session_index", order: str = "step") -> DataFrame:
    """Add events over start ≤ step < end to a base column: rectangles sum, decaying pulses take the max."""
    from sensorframe.operators.series import clean_series
    base = clean_series(readings, key, order, channels=[column]).select(key, order, F.col(column).alias("base"))
    if mode == "rectangle":
        out = _rectangles(base, events, key, order)
    elif mode == "decay":
        out = _largest_pulse(base, events, tau, key, order)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.select(key, F.col(order).cast("int"), "base", "added", (F.col("base") + F.col("added")).alias("value"))
