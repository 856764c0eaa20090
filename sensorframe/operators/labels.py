"""Label post-processing shared by scoring and survey preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import presets


def normalize_shares(df: DataFrame, rem: str = "rem_pct", deep: str = "deep_pct") -> DataFrame:
    """Clip REM to [5, 40] and deep to [5, 80], rescale so the three shares sum to 100.

    REM and deep are rounded half to even at one decimal; light takes the rest.
    """
    r = F.least(F.lit(presets.REM_RANGE[1]), F.greatest(F.lit(presets.REM_RANGE[0]), F.col(rem)))
    d = F.least(F.lit(presets.DEEP_RANGE[1]), F.greatest(F.lit(presets.DEEP_RANGE[0]), F.col(deep)))
    total = r + d + F.greatest(F.lit(5.0), F.lit(100.0) - r - d)
    out = df.withColumns({rem: F.bround(r * 100.0 / total, 1), deep: F.bround(d * 100.0 / total, 1)})
    return out.withColumn("light_pct", F.lit(100.0) - F.col(rem) - F.col(deep))
