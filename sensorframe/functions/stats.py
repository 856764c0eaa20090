"""Distribution functions for p-values, as Spark expressions or small Arrow UDFs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def kolmogorov_p_value(d: Column, n1: Column, n2: Column, terms: int = 100) -> Column:
    """Two-sided two-sample KS p-value from D and the sample sizes.

    Uses the Kolmogorov limit series 2·Σ(−1)^(j−1)·exp(−2j²λ²) with Stephens'
    small-sample scaling λ = (√m + 0.12 + 0.11/√m)·D, m = n1·n2/(n1+n2);
    1 when λ is below 0.2, where the series has not converged.
    """
    m = F.sqrt(n1 * n2 / (n1 + n2))
    lam = (m + F.lit(0.12) + F.lit(0.11) / m) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * lam * lam))
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(d.isNull(), F.lit(None)).when(lam < 0.2, F.lit(1.0)).otherwise(p)


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def angle_tail(angle: float, df: float) -> float:
    """Share of Student's t distribution beyond ±√df·tan(``angle``), for 0 ≤ ``angle`` ≤ π/2.

    Written in the angle, the density is proportional to cos(x)^(df−1). It is
    integrated numerically up to π/2, or to where it has faded out.
    """
    end = min(math.pi / 2, angle + 12 / math.sqrt(df))
    x = angle + (end - angle) * (_NODES + 1) / 2
    log_scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(math.pi) / 2
    density = np.exp(log_scale + (df - 1) * np.log(np.cos(x)))
    return float(min(1.0, (end - angle) * (_WEIGHTS @ density)))


def t_test_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if df <= 0 or t is None or math.isnan(t):
        return float("nan")
    return angle_tail(math.atan(abs(t) / math.sqrt(df)), df)


@pandas_udf(DoubleType())
def correlation_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Two-sided p-value of a Pearson r from n pairs; NULL for fewer than three."""
    known = r.notna() & (n >= 3)
    return pd.Series([angle_tail(math.asin(min(1.0, abs(a))), b - 2) if k else None for a, b, k in zip(r, n, known)],
                     dtype="float64")
