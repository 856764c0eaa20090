"""Session table sinks: Parquet, a header CSV with JSON series cells, and a JSON manifest."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from sensorframe import presets
from sensorframe.session import work_path

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}


def series_as_json(df: DataFrame, digits: int = 3) -> DataFrame:
    """Replace every array series column by JSON text of its samples rounded to ``digits``."""
    cols = []
    for name, dtype in df.dtypes:
        if name in presets.SERIES_COLUMNS and dtype.startswith("array"):
            cols.append(F.to_json(F.transform(F.col(name), lambda x: F.round(x, digits))).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def csv_schema(df: DataFrame) -> StructType:
    """The table's schema with array series as text, as they are stored in CSV."""
    return StructType([StructField(f.name, StringType() if f.name in presets.SERIES_COLUMNS else f.dataType, True)
                       for f in df.schema.fields])


def write_session_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the table as header CSV (series as quoted JSON arrays) and return it read back with its schema."""
    text = series_as_json(df)
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS).schema(csv_schema(df)).csv(path)


def parse_series(df: DataFrame) -> DataFrame:
    """Turn JSON series text back into arrays of doubles."""
    return df.withColumns({c: F.from_json(F.col(c), ArrayType(DoubleType())) for c in presets.SERIES_COLUMNS
                           if c in df.columns})


def manifest(sessions: DataFrame, created_on: datetime.date | None = None, dt_minutes: int = presets.DT_MINUTES,
             n_columns: int | None = None) -> DataFrame:
    """One row describing a session table: counts, grid, channels, column roles and strata levels."""
    series = [c for c in presets.SERIES_COLUMNS if c in sessions.columns]
    lengths = [F.size(c) for c in series]
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("session_index").alias("n_sessions"),
            F.max(F.greatest(*lengths)).alias("n_steps") if lengths else F.lit(0).alias("n_steps")]
    aggs += [F.count(c).alias(f"_has_{c}") for c in series]
    aggs += [F.collect_set(f).alias(f"_lv_{f}") for f in ("season", "age_group", "sensitivity")]
    agg = sessions.agg(*aggs)
    channels = F.filter(F.array(*[F.when(F.col(f"_has_{c}") > 0, F.lit(c[3:])) for c in series]),
                        lambda x: x.isNotNull())

    def ordered(field, levels):
        return F.filter(F.array(*[F.lit(lv) for lv in levels]), lambda lv: F.array_contains(F.col(f"_lv_{field}"), lv))

    created = F.lit(created_on).cast("date") if created_on is not None else F.current_date()
    features = [c for c in presets.FEATURE_COLUMNS if c in sessions.columns]
    targets = [c for c in presets.LABEL_COLUMNS if c in sessions.columns]
    return agg.select(
        "n_rows", "n_sessions", F.lit(n_columns or len(sessions.columns)).cast("int").alias("n_columns"),
        F.lit(dt_minutes).cast("int").alias("dt_minutes"), F.col("n_steps").cast("int"),
        channels.alias("channels"), F.array(*[F.lit(c) for c in features]).alias("feature_columns"),
        F.array(*[F.lit(c) for c in targets]).alias("target_columns"),
        ordered("season", presets.SEASONS).alias("seasons"), ordered("age_group", presets.AGE_GROUPS).alias("age_groups"),
        ordered("sensitivity", presets.SENSITIVITIES).alias("sensitivities"), created.alias("created_on"))


def write_manifest(sessions: DataFrame, table_path: str, created_on: datetime.date | None = None) -> DataFrame:
    """Write the manifest as JSON next to the table (``<table>.manifest.json``) and return it."""
    out = manifest(sessions, created_on)
    path = table_path.rstrip("/") + ".manifest.json"
    out.coalesce(1).write.mode("overwrite").json(path)
    return out


def write_session_table(spark: SparkSession, sessions: DataFrame, folder: str,
                        created_on: datetime.date | None = None) -> dict[str, str]:
    """Parquet table, CSV copy and manifest under ``folder``; returns their paths."""
    paths = {"parquet": os.path.join(folder, "sessions"), "csv": os.path.join(folder, "sessions_csv")}
    sessions.write.mode("overwrite").parquet(paths["parquet"])
    written = spark.read.parquet(paths["parquet"])
    write_session_csv(written, paths["csv"])
    write_manifest(written, paths["parquet"], created_on)
    paths["manifest"] = paths["parquet"] + ".manifest.json"
    return paths


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared work folder, and read back from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _content(df: DataFrame) -> tuple:
    """Row count and two order-free sums of row hashes: equal for tables with the same rows."""
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first())


def checked_session_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the table as CSV and return what was read back; an error if that differs from the input."""
    back = write_session_csv(df, path)
    if _content(back) != _content(series_as_json(df)):
        raise ValueError(f"the CSV files in {path} do not hold the rows that were written")
    return back
