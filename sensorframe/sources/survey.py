"""Sleep survey ingest: typed and normalised survey nights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import encode_binary, parse_timestamp, season_of

SURVEY_COLUMNS = ("id", "age", "gender", "smoking", "bedtime", "wakeup", "season", "sleep_duration",
                  "sleep_efficiency", "rem_pct", "deep_pct", "light_pct", "awakenings", "caffeine",
                  "alcohol", "exercise")


def survey_nights(raw: DataFrame) -> DataFrame:
    """One typed row per survey night.

    Rows equal in ``id`` are copies and count once. Gender and smoking are
    encoded 1/0 (male/female, yes/no; anything else NULL), bed and wake
    times are parsed, and the season follows the bedtime's month.
    """
    bedtime = parse_timestamp("bedtime", presets.SURVEY_TIME_FORMATS)
    wakeup = parse_timestamp("wakeup_time", presets.SURVEY_TIME_FORMATS)
    df = raw.dropDuplicates(["id"])
    return df.select(
        F.col("id").cast("bigint"), F.col("age").cast("double"),
        encode_binary("gender", "male", "female").alias("gender"),
        encode_binary("smoking_status", "yes", "no").alias("smoking"),
        bedtime.alias("bedtime"), wakeup.alias("wakeup"), season_of(bedtime).alias("season"),
        F.col("sleep_duration").cast("double"), F.col("sleep_efficiency").cast("double"),
        F.col("rem_sleep_percentage").cast("double").alias("rem_pct"),
        F.col("deep_sleep_percentage").cast("double").alias("deep_pct"),
        F.col("light_sleep_percentage").cast("double").alias("light_pct"),
        F.col("awakenings").cast("double"),
        F.col("caffeine_consumption").cast("double").alias("caffeine"),
        F.col("alcohol_consumption").cast("double").alias("alcohol"),
        F.col("exercise_frequency").cast("double").alias("exercise"),
    )


def numeric_columns(df: DataFrame, exclude=("id",)) -> list[str]:
    """Numeric columns of a table, in table order, without ``exclude``."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [n for n, t in df.dtypes if (t in numeric or t.startswith("decimal")) and n not in exclude]
