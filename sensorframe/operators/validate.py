"""Dataset validation: distribution tests, moment comparisons and rule checks.

Checks return rows; a check whose inputs are too few is reported with NULL
``passed`` (skipped) rather than dropped, so a scorecard can count it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import safe_corr
from sensorframe.functions.stats import correlation_p_value, kolmogorov_p_value
from sensorframe.operators.joins import lookup
from sensorframe.operators.ranks import with_running_sums
from sensorframe.sources.export import written

CHECK_SCHEMA = "tier int, name string, actual double, threshold double, n bigint, passed boolean"


def sample_counts(samples: DataFrame) -> DataFrame:
    """(name, v, n_synthetic, n_real): how often each value occurs on both sides of each comparison.

    ``samples`` has columns name, v and is_real; missing values are left out. Every
    test below reads these counts, so the samples themselves are read once.
    """
    present = samples.where(F.col("v").isNotNull() & ~F.isnan("v"))
    return written(present.groupBy("name", "v").agg(F.count_if(~F.col("is_real")).alias("n_synthetic"),
                                                    F.count_if("is_real").alias("n_real")), "sample_counts")


def paired(name: str, synthetic: DataFrame, real: DataFrame, value: str = "v") -> DataFrame:
    """Both samples of one comparison as rows (name, v, is_real)."""
    sides = [df.select(F.lit(name).alias("name"), F.col(value).cast("double").alias("v"), F.lit(is_real).alias("is_real"))
             for df, is_real in ((synthetic, False), (real, True))]
    return sides[0].unionByName(sides[1])


def ks_two_sample(counts: DataFrame, names: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """name, sizes, D, p-value and passed (p > alpha) of each comparison; a skipped row where a side is empty.

    D is the largest distance of the two distribution functions, at any value.
    """
    n1, n2 = F.col("n_synthetic"), F.col("n_real")
    sums = with_running_sums(counts, ["name"], ["n_synthetic", "n_real"])
    gap = F.abs((F.col("before_n_synthetic") + n1) / F.col("all_n_synthetic") - (F.col("before_n_real") + n2) / F.col("all_n_real"))
    stat = (sums.where("all_n_synthetic > 0 AND all_n_real > 0").groupBy("name")
            .agg(F.max("all_n_synthetic").alias("n_synthetic"), F.max("all_n_real").alias("n_real"), F.max(gap).alias("d")))
    p = kolmogorov_p_value(F.col("d"), n1.cast("double"), n2.cast("double"))
    tests = counts.sparkSession.createDataFrame([(n,) for n in names], "name string").join(stat, "name", "left")
    return tests.select(F.when(F.col("d").isNull(), "skipped").otherwise(F.col("name")).alias("name"), "n_synthetic", "n_real", "d",
                        p.alias("p_value"), (p > alpha).alias("passed"))


def compare_moments(counts: DataFrame) -> DataFrame:
    """name, source, mean, population std, skewness m3/m2^1.5 and excess kurtosis m4/m2² − 3 of both sides.

    There is no bias correction, and constant samples have no skewness or kurtosis.
    """
    sides = counts.unpivot(["name", "v"], ["n_synthetic", "n_real"], "source", "n").where("n > 0").withColumn("source", F.substring("source", 3, 9))
    of = ["name", "source"]
    means = sides.groupBy(*of).agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"), (F.min("v") == F.max("v")).alias("flat"))
    away = F.col("v") - F.col("mean")
    m = sides.join(lookup(means), of).groupBy(*of).agg(
        F.max("mean").alias("mean"), F.max("flat").alias("flat"),
        *[(F.sum(F.pow(away, F.lit(k)) * F.col("n")) / F.sum("n")).alias(f"m{k}") for k in (2, 3, 4)])
    spread = ~F.col("flat")
    return m.select(*of, "mean", F.when(spread, F.sqrt("m2")).otherwise(0.0).alias("std"),
                    F.when(spread, F.col("m3") / F.pow("m2", F.lit(1.5))).alias("skewness"),
                    F.when(spread, F.col("m4") / F.pow("m2", F.lit(2)) - 3).alias("kurtosis"))


def conditional_mean_checks(sessions: DataFrame, min_rows: int = 10) -> DataFrame:
    """Mean efficiency where temperature stays in band (≥ 0.78) and where light events are many (≤ 0.72)."""
    eff = F.col("sleep_efficiency")
    good = F.col("temp_optimal_fraction") > 0.8
    many = F.col("light_event_count") > 4
    agg = sessions.agg(F.count_if(good).alias("n_good"), F.avg(F.when(good, eff)).alias("m_good"),
                       F.count_if(many).alias("n_many"), F.avg(F.when(many, eff)).alias("m_many"))
    rows = F.array(
        F.struct(F.lit("efficiency_good_temperature").alias("name"), F.col("n_good").alias("n"),
                 F.when(F.col("n_good") >= min_rows, F.col("m_good")).alias("actual"), F.lit(0.78).alias("threshold"),
                 F.when(F.col("n_good") >= min_rows, F.col("m_good") >= 0.78).alias("passed")),
        F.struct(F.lit("efficiency_many_light_events").alias("name"), F.col("n_many").alias("n"),
                 F.when(F.col("n_many") >= min_rows, F.col("m_many")).alias("actual"), F.lit(0.72).alias("threshold"),
                 F.when(F.col("n_many") >= min_rows, F.col("m_many") <= 0.72).alias("passed")))
    return agg.select(F.explode(rows).alias("c")).select("c.name", F.col("c.n").cast("bigint").alias("n"),
                                                         "c.actual", "c.threshold", "c.passed")


def deep_awakenings_correlation(sessions: DataFrame, threshold: float = -0.2, min_rows: int = 10) -> DataFrame:
    """Pearson r of deep share and awakenings, its two-sided p-value, passed when r < threshold."""
    d, a = F.col("deep_pct"), F.col("awakenings").cast("double")
    both = sessions.filter(d.isNotNull() & a.isNotNull())
    agg = both.agg(F.count(F.lit(1)).alias("n"), safe_corr(d, a).alias("_r"))
    ok = (F.col("n") >= min_rows) & F.col("_r").isNotNull()
    r = F.when(ok, F.col("_r"))
    return agg.select(F.col("n").cast("bigint"), r.alias("r"),
                      F.when(ok, correlation_p_value(F.col("_r"), F.col("n").cast("double"))).alias("p_value"),
                      F.lit(threshold).alias("threshold"), F.when(ok, F.col("_r") < threshold).alias("passed"))


def group_order_checks(sessions: DataFrame, min_rows: int = 10) -> DataFrame:
    """Seniors wake more than the young; summer nights are warmer than winter ones."""
    senior, young = F.col("age_group") == "senior", F.col("age_group") == "young"
    summer, winter = F.col("season") == "summer", F.col("season") == "winter"
    aw, tm = F.col("awakenings").cast("double"), F.col("temp_mean")
    agg = sessions.agg(
        F.count_if(senior).alias("ns"), F.count_if(young).alias("ny"),
        F.avg(F.when(senior, aw)).alias("ms"), F.avg(F.when(young, aw)).alias("my"),
        F.count_if(summer).alias("nsu"), F.count_if(winter).alias("nw"),
        F.avg(F.when(summer, tm)).alias("msu"), F.avg(F.when(winter, tm)).alias("mw"))

    def check(name, nh, nl, mh, ml):
        ok = (F.col(nh) >= min_rows) & (F.col(nl) >= min_rows)
        diff = F.col(mh) - F.col(ml)
        return F.struct(F.lit(name).alias("name"), F.col(nh).cast("bigint").alias("n_high"),
                        F.col(nl).cast("bigint").alias("n_low"), F.when(ok, diff).alias("actual"),
                        F.when(ok, diff > 0).alias("passed"))

    rows = F.array(check("age_awakenings_order", "ns", "ny", "ms", "my"),
                   check("season_temperature_order", "nsu", "nw", "msu", "mw"))
    return agg.select(F.explode(rows).alias("c")).select("c.*")


def stage_sum_check(sessions: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Largest |rem + deep + light − 100| over sessions with all three shares."""
    r, d, lt = F.col("rem_pct"), F.col("deep_pct"), F.col("light_pct")
    ok = r.isNotNull() & d.isNotNull() & lt.isNotNull()
    agg = sessions.agg(F.count_if(ok).alias("n"), F.max(F.when(ok, F.abs(r + d + lt - 100.0))).alias("e"))
    return agg.select(F.col("n").cast("bigint"), F.col("e").alias("max_abs_error"), F.lit(threshold).alias("threshold"),
                      F.when(F.col("n") > 0, F.col("e") <= threshold).alias("passed"))


def scorecard(checks: DataFrame) -> DataFrame:
    """Append the overall score row: 100 × passed / evaluated checks (0 when none were evaluated)."""
    score = checks.agg(F.count("passed").alias("_e"), F.count_if(F.col("passed")).alias("_p")).select(
        F.lit(0).alias("tier"), F.lit("score").alias("name"),
        F.when(F.col("_e") > 0, F.lit(100.0) * F.col("_p") / F.col("_e")).otherwise(F.lit(0.0)).alias("actual"),
        F.lit(None).cast("double").alias("threshold"), F.col("_e").cast("bigint").alias("n"),
        F.lit(None).cast("boolean").alias("passed"))
    return checks.unionByName(score)
