"""Exact deduplication by merging sorted runs of text digests up a tree.

Rows are dealt to runs of bounded size by a hash of their id, and each run is
written sorted by digest. ``fan_in`` neighbouring runs merge into one at every
level, which leaves one entry per digest with the identifier to keep and the
number of rows. A text that fills a third of the table is one entry per run
after the first merge, so no task ever gathers its copies. The way back down
goes by (run, digest) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import SENT_IDS, stored
from sensorframe.operators.joins import broadcast_if_small
from sensorframe.sources.tables import read_table

RUN_ROWS = 100_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; a missing text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                     fan_in: int = 8, run_rows: int = RUN_ROWS) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are: digest and byte length must agree.
    ``keep`` is ``largest`` or ``smallest`` identifier. Missing texts count as
    empty and so are copies of each other. Rows repeated with the same id count
    in ``group_size`` and share one decision; a row without id is kept only if
    no row of its text has one. An empty table gives an empty result. Other
    columns of ``docs`` are not read.
    """
    if keep not in ("largest", "smallest") or fan_in < 2:
        raise ValueError("keep is 'largest' or 'smallest', and at least two runs merge at a time")
    best = F.max if keep == "largest" else F.min
    text = F.coalesce(docs[text_col], F.lit(""))
    leaves = stored(docs.select(docs[id_col].alias("id"), text_digest(text).alias("digest"),
                                F.octet_length(text).alias("n_bytes")), "digests")
    runs = max(1, -(-leaves.count() // run_rows))
    sorted_runs = stored(leaves.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(runs)))
                         .repartition("run", F.substring("digest", 1, 1)).sortWithinPartitions("run", "digest", "id"),
                         "digest_runs")
    first = sorted_runs.groupBy("run", "digest", "n_bytes").agg(best("id").alias("keep_id"), F.count("*").alias("n"))
    merged, width = first.withColumnRenamed("run", "node"), runs
    while width > 1:
        width = -(-width // fan_in)
        merged = (merged.groupBy(F.floor(F.col("node") / fan_in).alias("node"), "digest", "n_bytes")
                  .agg(best("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    top = merged.select("digest", "n_bytes", "keep_id", F.col("n").alias("group_size"))
    by_run = first.select("run", "digest", "n_bytes").join(top, ["digest", "n_bytes"])
    return sorted_runs.join(by_run, ["run", "digest", "n_bytes"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row per text, all columns kept; of rows repeated with one id, any one stays."""
    decided = stored(exact_duplicates(docs, id_col, text_col, **options)
                     .groupBy(F.col(id_col).alias("_id"), F.unhex("text_sha256").alias("_digest"), "kept")
                     .agg(F.count("*").alias("n")), "decided")
    keyed = docs.withColumns({"_this": docs[id_col], "_text": text_digest(docs[text_col])})
    same = keyed["_this"].eqNullSafe(F.col("_id")) & (keyed["_text"] == F.col("_digest"))
    single = keyed.join(broadcast_if_small(decided.where("n > 1 or not kept"), SENT_IDS), same, "left_anti")
    if decided.where("n > 1 and kept").isEmpty():
        return single.drop("_this", "_text")
    repeated = keyed.join(decided.where("n > 1 and kept"), same, "left_semi").dropDuplicates(["_this", "_text"])
    return single.unionByName(repeated).drop("_this", "_text")


def exact_duplicates_job(spark, folder: str) -> DataFrame:
    """Which document of each set of identical texts stays, for every document."""
    return exact_duplicates(read_table(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
