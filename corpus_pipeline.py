"""Turns a document table into packed training sequences.

Each stage reads what the one before it kept, as Parquet files in the shared
work folder, so a run can be inspected stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm import exact_dedup, near_dedup, packing, quality, toxicity
from sensorframe.llm.storage import stored
from sensorframe.sources.tables import read_table


def toxicity_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic ones."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return quality.drop_poor(docs, read_table(spark, folder, "labels"))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of identical texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", toxicity_stage),
    ("quality", quality_stage),
    ("exact_dedup", exact_dedup_stage),
    ("near_dedup", near_dedup_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
