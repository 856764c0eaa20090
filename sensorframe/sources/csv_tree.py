"""CSV exports in folder trees: find the right file of each export and read it by its own header.

An export is a folder below a common root. Its data lies in some CSV file, under one of a few
known names or another one, next to notes and code lists. Files differ in the order of their
columns and pad their headers with white space.
"""

from __future__ import annotations

import csv
import re
import warnings
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.joins import broadcast_if_small

SENSOR_FILES = ("room_occupancy.csv", "occupancy_estimation.csv", "occupancy.csv")
SURVEY_FILES = ("sleep_efficiency.csv",)

SENSOR_COLUMNS = {"date": ("date", "string"), "Temperature": ("Temperature", "double"), "Humidity": ("Humidity", "double"),
                  "Light": ("Light", "double"), "CO2": ("CO2", "double"), "HumidityRatio": ("HumidityRatio", "double"),
                  "Occupancy": ("Occupancy", "int")}
SURVEY_COLUMNS = {"id": ("ID", "bigint"), "age": ("Age", "double"), "gender": ("Gender", "string"), "bedtime": ("Bedtime", "string"),
                  "wakeup_time": ("Wakeup time", "string"), "sleep_duration": ("Sleep duration", "double"),
                  "sleep_efficiency": ("Sleep efficiency", "double"), "awakenings": ("Awakenings", "double"),
                  "smoking_status": ("Smoking status", "string")}


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    """(folder, path, file, location) of every CSV file below the folders in ``root``.

    ``folder`` is the export, ``path`` the file's place in it, ``file`` its encoded address as
    scans report it. Only names are read. Names that begin with a dot or an underscore
    are hidden files to Spark and don't count.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]")
             .load(root).select(F.col("path").alias("location"), F.col("_metadata.file_path").alias("file")))
    below = F.split(F.substring_index("location", root.rstrip("/").rpartition(":")[2] + "/", -1), "/", 2)
    return found.select(below[0].alias("folder"), below[1].alias("path"), "file", "location").where("path IS NOT NULL")


def chosen_files(files: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """One row of ``files`` per folder: the first candidate by name, whatever its case, else any; then the first path.

    ``is_known`` tells whether the file bears a candidate's name.
    """
    name = F.lower(F.substring_index("path", "/", -1))
    place = F.array_position(F.array(*[F.lit(c.lower()) for c in candidates]), name)
    rank = F.when(place > 0, place).otherwise(len(candidates) + 1)
    best = files.groupBy("folder").agg(F.min(F.struct(rank.alias("rank"), "path", "file", "location")).alias("best"))
    return best.select("folder", "best.path", "best.file", "best.location", (F.col("best.rank") <= len(candidates)).alias("is_known"))


def header_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """(file, header): the first line of each text file."""
    lines = spark.read.text(list(locations)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    first = F.min_by("value", F.struct("start", "line"))
    return lines.groupBy("file").agg(first.alias("header"))


def _literal(location: str) -> str:
    """A path in which no character is a wildcard."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _read_layout(spark: SparkSession, header: str, locations: Sequence[str], columns: dict[str, tuple[str, str]]) -> DataFrame:
    """The records of files that all begin with the line ``header``."""
    names = [name.strip("﻿ \t\r\n\v\f") for name in next(csv.reader([header]), [])]
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    records = (spark.read.schema(schema or "c0 string").option("header", True).option("multiLine", True).option("escape", '"')
               .csv([_literal(x) for x in locations]))

    def cell(name: str, kind: str):
        if name not in names:
            return F.lit(None).cast(kind)
        text = F.nullif(F.col(f"c{names.index(name)}"), F.lit(""))
        if kind == "string":
            return text
        return F.trim(text).try_cast("double").try_cast(kind) if kind == "int" else F.trim(text).try_cast(kind)

    return records.select(F.col("_metadata.file_path").alias("file"), *[cell(*source).alias(c) for c, source in columns.items()])


def read_exports(spark: SparkSession, root: str, candidates: Sequence[str], columns: dict[str, tuple[str, str]]) -> DataFrame:
    """The records of one CSV file per folder of ``root``: folder, path and ``columns``.

    ``columns`` maps each column to the header it is found by and its type. White space around
    headers is ignored, the first of several equal ones counts, and other columns are dropped.
    A missing column, an empty cell or one that is no number gives NULL. Quoted cells may
    hold commas, quotes and line breaks, header names no line breaks. Repeated records are kept.
    A warning names folders in which no file bears a candidate's name; folders without CSV
    files have no rows. Files with the same header line are read together.
    """
    chosen = chosen_files(csv_files(spark, root), candidates)
    rows = chosen.select("folder", "location", "is_known").collect()
    unknown = sorted(r.folder for r in rows if not r.is_known)
    if unknown:
        warnings.warn(f"no {' or '.join(candidates)} in {len(unknown)} folders, took another CSV file: {', '.join(unknown[:10])}", stacklevel=2)
    layouts = defaultdict(list)
    if rows:
        headers = header_lines(spark, [_literal(r.location) for r in rows])
        for r in chosen.join(headers, "file").select("location", "header").collect():
            layouts[r.header].append(r.location)
    kinds = ", ".join(f"`{c}` {kind}" for c, (_, kind) in columns.items())
    records = reduce(DataFrame.unionByName, [_read_layout(spark, h, at, columns) for h, at in sorted(layouts.items())],
                     spark.createDataFrame([], f"file string, {kinds}"))
    return records.join(broadcast_if_small(chosen.select("folder", "path", "file")), "file").select("folder", "path", *columns)
