"""Ordinary least squares and regression accuracy, as distributed aggregates.

OLS is solved from its normal equations: one aggregate sums the cross
products X'X and X'y over all rows (partial sums on every task), and the
small (p+1)×(p+1) system is solved on the driver. The fit is exact and the
data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_fit(df: DataFrame, y: str, predictors: Sequence[str]) -> dict[str, float]:
    """Coefficients (``intercept`` first) minimising the squared residuals of ``y``.

    Rows with a NULL in ``y`` or a predictor are left out. Collinear
    predictors get the minimum-norm solution; fitted values are unique.
    """
    names = ["intercept", *predictors]
    cols: list[Column] = [F.lit(1.0)] + [F.col(p).cast("double") for p in predictors]
    yv = F.col(y).cast("double")
    complete = df.filter(yv.isNotNull())
    for p in predictors:
        complete = complete.filter(F.col(p).isNotNull())
    k = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(cols[i] * yv).alias(f"xy_{i}") for i in range(k)]
    row = complete.agg(*aggs).first().asDict()
    if row["xx_0_0"] is None:
        return {n: None for n in names}
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    beta_scaled, *_ = np.linalg.lstsq(xtx / np.outer(scale, scale), xty / scale, rcond=1e-12)
    beta = beta_scaled / scale
    return {n: float(b) for n, b in zip(names, beta)}


def predict_linear(coefficients: dict[str, float], fill_null: float | None = None) -> Column:
    """The fitted value as a column expression; ``fill_null`` replaces NULL predictors."""
    out = F.lit(coefficients["intercept"])
    for name, b in coefficients.items():
        if name == "intercept":
            continue
        x = F.col(name).cast("double")
        if fill_null is not None:
            x = F.coalesce(x, F.lit(float(fill_null)))
        out = out + F.lit(b) * x
    return out


def coefficients_frame(spark, coefficients: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(coefficients.items()), "term string, coefficient double")


def regression_metrics(pairs: DataFrame, target: str = "target", actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """n, RMSE, MAE, R² (NULL when the actuals are constant) and mean residual per target."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    e = a - p
    data = pairs.filter(a.isNotNull() & p.isNotNull())
    agg = data.groupBy(target).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"), F.var_pop(a).alias("_var"), F.avg(e).alias("mean_residual"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return agg.select(target, "n", "rmse", "mae", r2.alias("r2"), "mean_residual")
