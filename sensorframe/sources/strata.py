"""Session context ingest: clean strata levels, one row per session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import level_or_null


def _agreed(c: str) -> Column:
    """The value all non-NULL values share; NULL if they disagree or there are none."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def session_strata(raw: DataFrame) -> DataFrame:
    """Normalised season, age group and sensitivity per session.

    Levels are trimmed and lower-cased; unknown spellings become NULL. A
    session entered several times keeps, per field, the value its rows agree
    on. ``n_rows`` counts the input rows of the session.
    """
    df = raw.select(
        F.col("session_index").cast("bigint"), F.col("night_date").cast("date"),
        level_or_null("season", presets.SEASONS).alias("season"),
        level_or_null("age_group", presets.AGE_GROUPS).alias("age_group"),
        level_or_null("sensitivity", presets.SENSITIVITIES).alias("sensitivity"),
    )
    return df.groupBy("session_index").agg(
        _agreed("night_date").alias("night_date"), _agreed("season").alias("season"),
        _agreed("age_group").alias("age_group"), _agreed("sensitivity").alias("sensitivity"),
        F.count(F.lit(1)).alias("n_rows"))


def known_strata(strata: DataFrame) -> DataFrame:
    """Sessions whose three levels are all known."""
    return strata.filter(F.col("season").isNotNull() & F.col("age_group").isNotNull()
                         & F.col("sensitivity").isNotNull())
