"""Chat transcripts from every participant's point of view.

A conversation with three speakers becomes three training texts: in each, one
speaker is the assistant whose words are learned, and the others are users
under their own names. System turns stay system turns in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.storage import keyed_schema
from sensorframe.sources.tables import read_table

OPEN, CLOSE = "<|turn|>", "<|end|>"
SYSTEM = "system"
NOBODY = "unknown"
BUCKET_TURNS = 1000


def _inert(words: str) -> str:
    """``words`` with a backslash in every marker, so that they cannot open or close a turn."""
    return words.replace("<|", "<\\|")


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """(text, spans): the (name, words) turns as seen by ``speaker``, and what to learn.

    Spans are character ranges that cover the speaker's own words with the end
    marker. Markers inside words and names are made inert, and names take one
    line, so that no turn can open another.
    """
    parts, spans, at = [], [], 0
    for name, words in turns:
        head = "assistant" if name == speaker else SYSTEM if name == SYSTEM else f"user {_inert(' '.join(name.splitlines()))}"
        head = f"{OPEN}{head}\n"
        body = _inert(words) + CLOSE
        if name == speaker:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), spans


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, from places inside buckets and the buckets' sizes."""
    order = ["turn", "speaker", "words"]
    inside = Window.partitionBy("conv", "bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    sizes = turns.groupBy("conv", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv").orderBy(F.col("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = turns.withColumn("place", F.row_number().over(inside) - 1)
    starts = starts.withColumnsRenamed({"conv": "of_conv", "bucket": "of_bucket"})
    same = F.col("conv").eqNullSafe(F.col("of_conv")) & (F.col("bucket") == F.col("of_bucket"))
    return (placed.join(starts, same).drop("of_conv", "of_bucket")
            .withColumn("place", F.col("place") + F.col("start")))


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", part_turns: int = 256) -> DataFrame:
    """One row per conversation, speaker and part: conv, speaker, part, n_turns, text, learn.

    ``learn`` holds the character ranges of ``text`` that the model learns; all
    else is context. Parts hold up to ``part_turns`` turns and follow one
    another without gap, so a conversation of any length never stands in one
    row or task. Turns are ordered by turn number, then speaker and words;
    turns without number come last. Exactly repeated turns count once. A
    missing speaker is called ``unknown``, turns without conversation are one conversation, a missing text is empty, and a
    conversation of system turns alone has no speaker and no rows. Other
    columns are not read.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"), turns[turn_col].cast("long").alias("turn"),
        F.coalesce(F.trim(turns[speaker_col]), F.lit(NOBODY)).alias("speaker"),
        F.coalesce(turns[text_col], F.lit("")).alias("words")).distinct()
    rows = rows.withColumn("bucket", F.coalesce(F.floor(F.col("turn") / BUCKET_TURNS), F.lit(2**62)))
    speakers = rows.where(F.col("speaker") != SYSTEM).select("conv", F.col("speaker").alias("seen_by")).distinct()
    parts = (_numbered(rows).groupBy("conv", F.floor(F.col("place") / part_turns).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "speaker", "words"))).alias("turns")))
    pairs = parts.join(speakers, parts["conv"].eqNullSafe(speakers["conv"])).drop(speakers["conv"])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            talks = [[(t["speaker"], t["words"]) for t in talk] for talk in batch.column(2).to_pylist()]
            done = [render(talk, by) for talk, by in zip(talks, batch.column(3).to_pylist(), strict=True)]
            learn = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(3), batch.column(1),
                pa.array([len(t) for t in talks], pa.int32()),
                pa.array([text for text, _ in done], pa.string()),
                pa.array(learn, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["conv", "speaker", "part", "n_turns", "text", "learn"])

    out = pairs.select("conv", "part", "turns", "seen_by").mapInArrow(
        draw, keyed_schema(rows, "conv", "speaker string, part long, n_turns int, text string, "
                                         "learn array<struct<start:int,end:int>>"))
    return out.withColumnRenamed("conv", conv_col)


def perspectives_job(spark, folder: str) -> DataFrame:
    """Every conversation rendered once per participant, with the spans to learn."""
    return perspectives(read_table(spark, folder, "conversations"))
