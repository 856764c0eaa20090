"""Cutting lineage through tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.operators.joins import broadcast_if_small
from sensorframe.session import work_path

SENT_IDS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and a table used twice is computed once.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_schema(rows: DataFrame, key: str, others: str) -> StructType:
    """The column ``key`` of ``rows``, whatever its type, followed by the DDL columns ``others``."""
    return StructType([rows.schema[key], *StructType.fromDDL(others).fields])


def of_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose id is in the column ``id`` of ``ids``; ``how`` may be left_anti for the others.

    Up to SENT_IDS ids are sent to the documents. Only for more are whole documents shuffled, once.
    """
    wanted = broadcast_if_small(stored(ids.select(F.col("id").alias("_wanted")).distinct(), "ids"), SENT_IDS)
    return docs.join(wanted, docs[id_col] == wanted["_wanted"], how)


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int | None, columns: tuple[str, ...] = ()) -> DataFrame:
    """(id, text, label, columns) of the rows of ``docs`` that have a label, or of about ``max_rows`` of them.

    These are picked from ``labels`` by a hash of their id, before any text is read. The
    texts are written once. Missing labels don't count; an id with two labels has both.
    """
    marked = labels.select(labels["doc_id"].alias("_id"), labels[label].cast("int").alias("label")).where("_id IS NOT NULL AND label IS NOT NULL").distinct()
    if max_rows is not None and (size := marked.count()) > max_rows:
        marked = marked.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / size))
    rows = docs.select(docs["doc_id"].alias("id"), docs["text"].alias("text"), *[docs[c].alias(c) for c in columns])
    sent = broadcast_if_small(stored(marked, "labels"), SENT_IDS)
    return stored(rows.join(sent, rows["id"] == sent["_id"]).drop("_id"), "labelled")
