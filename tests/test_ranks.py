"""Exact percentiles, running sums and moments from value counts, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from sensorframe.operators import filters, ranks, validate


def test_percentiles_of_a_hot_group_whose_values_all_differ(spark):
    rng = np.random.default_rng(2)
    groups = {1: rng.normal(size=20_000), 2: np.array([5.0]), 3: np.repeat([1.0, 2.0, 9.0], [50, 1, 49]), 4: rng.normal(size=7)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(4, None), (5, None)]
    df = spark.createDataFrame(rows, "room_id long, temperature double").repartition(7)
    probs = [0.0, 0.05, 0.333, 0.5, 1.0]
    got = {r.room_id: list(r)[1:] for r in filters.group_percentiles(df, "room_id", "temperature", probs, list("abcde")).collect()}
    assert set(got) == {1, 2, 3, 4}
    for g, values in groups.items():
        assert got[g] == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)
    trimmed = filters.quantile_trim(df.where("room_id = 1"))
    assert trimmed.count() == 18_000


def test_running_sums(spark):
    df = spark.createDataFrame([("a", 3.0, 2), ("a", 1.0, 5), ("a", 2.0, 1), ("b", 1.0, 4)], "g string, v double, n long")
    got = sorted(map(tuple, ranks.with_running_sums(df, ["g"]).select("g", "v", "before_n", "all_n").collect()))
    assert got == [("a", 1.0, 0, 8), ("a", 2.0, 5, 8), ("a", 3.0, 6, 8), ("b", 1.0, 0, 4)]


def test_moments(spark):
    """1, 2, 2, 5 have mean 2.5 and central moments 2.25, 3 and 11.0625."""
    sides = [spark.createDataFrame([(v,) for v in values], "v double") for values in ([1.0, 2.0, 2.0, 5.0, None], [3.0, 3.0])]
    got = {r.source: r for r in validate.compare_moments(validate.sample_counts(validate.paired("t", *sides))).collect()}
    odd, flat = got["synthetic"], got["real"]
    assert (odd.name, odd["mean"], odd["std"]) == ("t", 2.5, 1.5)
    assert odd.skewness == pytest.approx(3 / 1.5**3) and odd.kurtosis == pytest.approx(11.0625 / 2.25**2 - 3)
    assert (flat["mean"], flat["std"], flat.skewness, flat.kurtosis) == (3.0, 0.0, None, None)
