"""Room sensor log ingest: typed, timestamped readings and a quarantine.

The raw log carries its time as text in several layouts, with padding, junk
and impossible dates. Rows whose time parses become typed readings; the rest
keep their raw values in a quarantine table for inspection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import nan_to_null, parse_timestamp, season_of
from sensorframe.operators.partitions import dealt

# Canonical reading columns and the raw header spellings they accept (case and padding ignored).
MEASURE_ALIASES = {
    "temperature": ("temperature", "temp"),
    "humidity": ("humidity",),
    "light": ("light", "lux"),
    "co2": ("co2",),
    "humidity_ratio": ("humidityratio", "humidity_ratio"),
    "occupancy": ("occupancy",),
}

READING_COLUMNS = ("room_id", "sensor_id", "ts", "temperature", "humidity", "light", "co2",
                   "humidity_ratio", "occupancy", "season")


def alias_mapping(columns, aliases: dict[str, tuple[str, ...]] = MEASURE_ALIASES) -> dict[str, str]:
    """Raw header -> canonical name for aliased headers (trimmed, case-insensitive).

    Two raw columns mapping to the same canonical name is an error.
    """
    mapping: dict[str, str] = {}
    for raw in columns:
        key = raw.strip().lower()
        for canon, names in aliases.items():
            if key in names:
                if canon in mapping.values():
                    raise ValueError(f"columns collide on {canon!r}")
                mapping[raw] = canon
    return mapping


def canonical_names(df: DataFrame, aliases: dict[str, tuple[str, ...]] = MEASURE_ALIASES) -> DataFrame:
    """Rename aliased headers (trimmed, case-insensitive) to canonical names."""
    mapping = alias_mapping(df.columns, aliases)
    return df.withColumnsRenamed(mapping) if mapping else df


def raw_column(df: DataFrame, canonical: str) -> str | None:
    """The raw header that holds ``canonical`` in an unparsed log, if any."""
    for raw, canon in alias_mapping(df.columns).items():
        if canon == canonical:
            return raw
    return None


def parse_room_log(raw: DataFrame, time_column: str = "date", formats=presets.ROOM_LOG_TIME_FORMATS) -> DataFrame:
    """Add ``_ts``, parsed from the text in ``time_column``; NULL where it does not parse."""
    return raw.withColumn("_ts", parse_timestamp(time_column, formats))


def room_readings(raw: DataFrame, time_column: str = "date") -> DataFrame:
    """Parsed rows as typed readings, repeats removed, NaN as NULL, with the season of ``ts``."""
    df = canonical_names(parse_room_log(raw, time_column)).filter(F.col("_ts").isNotNull())
    measures = [nan_to_null(c).cast("double").alias(c) for c in
                ("temperature", "humidity", "light", "co2", "humidity_ratio")]
    out = df.select(F.col("room_id").cast("bigint"), F.col("sensor_id").cast("bigint"), F.col("_ts").alias("ts"),
                    *measures, F.col("occupancy").cast("int"), season_of("_ts").alias("season"))
    # Without this, each scan task would hold all rows of its share of the files to find repeats.
    return dealt(out, "room_id", "sensor_id", "ts").dropDuplicates()


def quarantined_rows(raw: DataFrame, time_column: str = "date") -> DataFrame:
    """Rows whose time does not parse, with their raw values."""
    return parse_room_log(raw, time_column).filter(F.col("_ts").isNull()).drop("_ts")


def ingest_room_log(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write readings (partitioned by season) and the quarantine under ``out_dir``.

    Both writes replace their target as a whole and the output is a pure
    function of the input, so a run stopped part-way and started again ends
    with exactly the rows of one complete run. Returns the written readings.
    """
    readings_path = os.path.join(out_dir, "readings")
    quarantine_path = os.path.join(out_dir, "quarantine")
    quarantined_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    readings = room_readings(raw)
    (readings.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("season").parquet(readings_path))
    return spark.read.schema(readings.schema).parquet(readings_path).select(*READING_COLUMNS)
