"""Packing documents into fixed-size training sequences by constrained best fit.

Each document goes to the fullest sequence that still has room for it and holds
neither a document of its source nor a copy of it. Open sequences are ordered by
the room they have left; every range of that order carries the bitmaps of
sources and copies that all its sequences share, so the search for the next
fitting sequence skips whole ranges that conflict.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import keyed_schema, stored
from sensorframe.sources.tables import read_table

GROUP_ROWS = 20_000
NO_BIN = -1  # all bits set: every document conflicts, because each carries bit 0


class OpenBins:
    """Bins by room left, in a binary tree over 0..capacity.

    A node holds the bits set in every bin below it. A document whose bits meet
    them conflicts with all of these bins, so the search passes the node by.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.shared = [NO_BIN] * (2 * self.size)
        self.leaves: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]

    def _refresh(self, room: int) -> None:
        bits = NO_BIN
        for mask in self.leaves[room]:
            bits &= mask
        at = room + self.size
        while at and self.shared[at] != bits:
            self.shared[at] = bits
            at >>= 1
            bits = self.shared[2 * at] & self.shared[2 * at + 1] if at else 0

    def add(self, room: int, mask: int, number: int) -> None:
        self.leaves[room].setdefault(mask, []).append(number)
        self._refresh(room)

    def take(self, length: int, mask: int) -> tuple[int, int, int] | None:
        """Remove and return (room, mask, number) of the tightest compatible bin, or None."""
        stack = [1]
        while stack:
            at = stack.pop()
            if self.shared[at] & mask:
                continue
            if at < self.size:
                depth = self.size.bit_length() - at.bit_length()
                if (at + 1 << depth) - self.size > length:
                    stack += [2 * at + 1, 2 * at]
                continue
            room = at - self.size
            if room < length:
                continue
            fitting = [held for held in self.leaves[room] if not held & mask]
            if fitting:
                held = min(fitting, key=lambda m: self.leaves[room][m][-1])
                number = self.leaves[room][held].pop()
                if not self.leaves[room][held]:
                    del self.leaves[room][held]
                self._refresh(room)
                return room, held, number
        return None


def _bits(keys: pd.Series, missing: pd.Series, first: int) -> tuple[list[int], int]:
    """A bit for every key that occurs more than once; others, and missing ones, never conflict."""
    known = keys[~missing]
    codes = {k: 1 << first + i for i, k in enumerate(known[known.duplicated(keep=False)].unique())}
    return [0 if gone else codes.get(k, 0) for k, gone in zip(keys, missing, strict=True)], first + len(codes)


def best_fit(lengths: list[int], masks: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(bin, start) of each item, taken in the given order; bit 0 of a mask is reserved."""
    bins, number, starts, where = OpenBins(capacity), 0, [], []
    for length, mask in zip(lengths, masks, strict=True):
        found = bins.take(length, mask | 1)
        if found is None:
            found = capacity, 0, number
            number += 1
        room, held, this = found
        where.append(this)
        starts.append(capacity - room)
        bins.add(room - length, held | mask, this)
    return where, starts


def pack_documents(docs: DataFrame, capacity: int, id_col: str = "doc_id", length_col: str = "length",
                   source_col: str = "source", cluster_col: str = "cluster", group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per piece of a document: id, piece, piece_start, length, bin, bin_start.

    A bin holds at most ``capacity``, at most one document of a source and at
    most one of a cluster of copies; a missing source or cluster conflicts with
    nothing. A document longer than ``capacity`` fills bins of its own, and only
    its rest is packed with others. Documents without length or of length 0
    get one piece of length 0 and share bins like others. Rows are dealt to
    groups of about ``group_rows`` by a hash of id, and each group is packed
    longest first on its own, so repeated runs give the same bins. Repeated
    rows are packed each. Other columns are not read.
    """
    rows = stored(docs.select(
        docs[id_col].alias("id"), F.coalesce(F.greatest(docs[length_col].cast("long"), F.lit(0)), F.lit(0)).alias("length"),
        F.xxhash64(docs[source_col]).alias("source"), docs[source_col].isNull().alias("no_source"),
        F.xxhash64(docs[cluster_col]).alias("cluster"), docs[cluster_col].isNull().alias("no_cluster")), "to_pack")
    groups = max(1, round(rows.count() / group_rows))
    full, rest = F.floor(F.col("length") / capacity), F.col("length") % capacity
    last = F.when((rest > 0) | (F.col("length") == 0), F.array(F.struct(full.alias("piece"), rest.alias("length"))))
    whole = F.when(full > 0, F.transform(F.sequence(F.lit(0).cast("long"), full - 1), lambda p: F.struct(
        p.alias("piece"), F.lit(capacity).cast("long").alias("length"))))
    empty = F.expr("cast(array() as array<struct<piece:bigint,length:bigint>>)")
    pieces = rows.select(
        "id", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("pack"),
        "source", "no_source", "cluster", "no_cluster",
        F.explode(F.concat(F.coalesce(whole, empty), F.coalesce(last, empty))).alias("p")).select(
        "id", "pack", "source", "no_source", "cluster", "no_cluster", "p.piece", "p.length")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        source, used = _bits(rows["source"], rows["no_source"], 1)
        cluster, _ = _bits(rows["cluster"], rows["no_cluster"], used)
        masks = [a | b for a, b in zip(source, cluster, strict=True)]
        where, starts = best_fit(rows["length"].tolist(), masks, capacity)
        return pd.DataFrame({"id": rows["id"], "piece": rows["piece"], "piece_start": rows["piece"] * capacity,
                             "length": rows["length"], "bin": [key[0] * 2**32 + b for b in where], "bin_start": starts})

    return (pieces.groupBy("pack").applyInPandas(
        pack, keyed_schema(pieces, "id", "piece long, piece_start long, length long, bin long, bin_start long"))
        .withColumnRenamed("id", id_col))


def pack_texts(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Pack a document table by UTF-8 length, with identical texts as clusters of copies."""
    text = F.coalesce(docs["text"], F.lit(""))
    return pack_documents(docs.select("doc_id", "source", F.octet_length(text).alias("length"),
                                      F.xxhash64(text).alias("cluster")), capacity)


def pack_documents_job(spark, folder: str) -> DataFrame:
    """Every document packed into sequences of 8,192 bytes."""
    return pack_texts(read_table(spark, folder, "documents"))
