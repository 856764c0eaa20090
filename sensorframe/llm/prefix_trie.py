"""Prefix trie of conversations: which openings are shared, by whom, and what sharing them saves.

A conversation becomes a path of turn digests, and equal conversations become one path.
Paths that begin alike go to the same shard, which packs them into a double-array trie:
the child of node ``s`` by turn ``c`` is slot ``base[s] + c``, and ``check`` of that slot
names ``s``. Walking the paths through these arrays gives every node its figures. The
nodes above the point where the shards part exist in several shards; there are few of
them, and their figures are merged for the whole table at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import stored

DIGEST = 32
SHARD_TURNS = 20_000
SHARD_PATHS = 5_000
ID_RANGE = 256
NO_MEMBERS = hashlib.sha256().hexdigest()
FIGURES = {"n_convs": "sum", "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum", "conv_id": "min", "ends_sha256": "max",
           "depth": "max", "words": "max", "parent_key": "max", "line": "max"}
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
               "ends_sha256 string, words long, key string, parent_key string, line array<string>")


def conversation_paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """(conv_id, path, words) of each conversation in ``members``: its turns' digests in a row, and each turn's words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGEST)
    one = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    lines = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return members.join(lines, "conv_id", "left").select(
        "conv_id", F.coalesce(F.array_join("turns.digest", ""), F.lit("")).alias("path"),
        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))


def _with_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a path from rows sorted by path and id range: its members are hashed as they pass by."""
    last = None
    for batch in batches:
        done = []
        for path, words, first, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if last and last["path"] == path:
                last["n"] += n
                last["hash"].update(b"," + ids.encode())
                continue
            if last:
                done.append(last | {"ends": last["hash"].hexdigest()})
            last = {"path": path, "words": words, "first": first, "n": n, "hash": hashlib.sha256(ids.encode())}
        yield _path_rows(done)
    if last:
        yield _path_rows([last | {"ends": last["hash"].hexdigest()}])


def _path_rows(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema({"path": pa.string(), "words": pa.list_(pa.int32()), "first": pa.int64(), "n": pa.int64(), "ends": pa.string()})
    return pa.RecordBatch.from_pylist([{k: r[k] for k in schema.names} for r in rows], schema)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, words, first, n, ends): smallest id, number and hashed ids of the conversations with each path.

    Ids are joined to text in ranges of ID_RANGE first, so that the conversations of a very
    common path reach the task which hashes them as few rows, and none is held there.
    """
    ranges = paths.groupBy("path", "words", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    line = ranges.repartition("path").sortWithinPartitions("path", "range").drop("range")
    return line.mapInArrow(_with_ends, "path string, words array<int>, first long, n long, ends string")


def with_shards(paths: DataFrame) -> DataFrame:
    """``paths`` with ``cut`` and ``shard``: paths with the same first ``cut`` turns share a shard.

    The cut is one turn, and twice as deep wherever more than SHARD_PATHS paths begin alike.
    """
    n_turns, start = F.length("path") / DIGEST, F.expr(f"substring(path, 1, {DIGEST} * cut)")
    paths, cut = stored(paths.withColumn("cut", F.lit(1)), "paths"), 1
    while True:
        crowded = (paths.where((F.col("cut") == cut) & (n_turns >= cut)).groupBy(start.alias("start"))
                   .agg(F.count("*").alias("n_paths")).where(F.col("n_paths") > SHARD_PATHS).select("start"))
        if crowded.isEmpty():
            break
        cut *= 2
        deeper = F.when(F.col("crowd").isNotNull(), cut).otherwise(F.col("cut"))
        paths = stored(paths.withColumn("start", start).join(crowded.withColumn("crowd", F.lit(1)), "start", "left")
                       .withColumn("cut", deeper).drop("start", "crowd"), "paths")
    shards = (paths.agg(F.sum(n_turns + 1)).first()[0] or 0) // SHARD_TURNS + 1
    return paths.withColumn("shard", F.pmod(F.xxhash64(start), F.lit(int(shards))))


class DoubleArray:
    """A trie over sequences of small whole numbers, which come sorted so that equal beginnings are neighbours."""

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check, self.depth = [0], [0], [0]
        self.slots = [0]  # parents before children
        self.low = self.high = 1
        open_nodes = [(0, 0, len(sequences))]
        while open_nodes:
            slot, at, end = open_nodes.pop()
            depth, children = self.depth[slot], []
            for i in range(at, end):
                if len(sequences[i]) > depth:
                    if not children or sequences[i][depth] != children[-1][0]:
                        children.append([sequences[i][depth], i, i])
                    children[-1][2] = i + 1
            if children:
                self._place(slot, [code for code, _, _ in children])
                open_nodes += [(self.base[slot] + code, first, last) for code, first, last in children]

    def _free(self, slot: int) -> bool:
        return slot >= len(self.check) or self.check[slot] < 0

    def _place(self, slot: int, codes: list[int]) -> None:
        """Find a base at which the slots of all ``codes`` are free, and take them."""
        least = min(codes)
        at = self.low if len(codes) == 1 else max(self.low, self.high)
        while not all(self._free(at + code - least) for code in codes):
            at += 1
        self.base[slot] = at - least
        for child in sorted(at + code - least for code in codes):
            while len(self.check) <= child:
                for column, value in ((self.check, -1), (self.base, 0), (self.depth, 0)):
                    column.append(value)
            self.check[child], self.depth[child] = slot, self.depth[slot] + 1
            self.slots.append(child)
        if len(codes) > 1:
            self.high = at + 1
        while not self._free(self.low):
            self.low += 1

    def walk(self, sequence: list[int]) -> Iterator[int]:
        """The slots of ``sequence`` from the root down."""
        slot = 0
        yield slot
        for code in sequence:
            child = self.base[slot] + code
            if self._free(child) or self.check[child] != slot:
                raise KeyError(code)
            slot = child
            yield slot


def dense_ids(paths: list[list[str]]) -> dict[str, int]:
    """Numbers for all turns, level by level, so that the children of a node mostly have neighbouring ones."""
    ids: dict[str, int] = {}
    depth, longer = 0, paths
    while longer := [p for p in longer if len(p) > depth]:
        for path in longer:
            ids.setdefault(path[depth], len(ids))
        depth += 1
    return ids


def shard_nodes(table: pa.Table) -> pa.Table:
    """The trie nodes of one shard; nodes above the cut carry a key and only what this shard knows of them."""
    rows = sorted(table.to_pylist(), key=lambda r: r["path"])
    turns = [[r["path"][i:i + DIGEST] for i in range(0, len(r["path"]), DIGEST)] for r in rows]
    ids = dense_ids(turns)
    codes = [[ids[t] for t in path] for path in turns]
    trie = DoubleArray(codes)
    nodes: dict[int, dict] = {s: {"depth": trie.depth[s], "parent": trie.check[s], "n_convs": 0, "n_children": 0, "n_leaves": 0,
                                  "saved_tokens": 0, "words": 0} for s in trie.slots}
    for row, path, sequence in zip(rows, turns, codes, strict=True):
        for depth, slot in enumerate(trie.walk(sequence)):
            node = nodes[slot]
            node["n_convs"] += row["n"]
            node["conv_id"] = min(row["first"], node.get("conv_id", row["first"]))
            if depth:
                node["words"] = row["words"][depth - 1]
            if depth < row["cut"] and "key" not in node:
                above = nodes[trie.check[slot]]
                node["key"] = hashlib.sha256((above["key"] + path[depth - 1]).encode()).hexdigest()[:DIGEST] if depth else ""
                node["line"] = [*above.get("line", []), node["key"]]
        node["ends_sha256"] = row["ends"]
    for slot in reversed(trie.slots):
        node, above = nodes[slot], nodes[trie.check[slot]]
        if "key" in node:
            node["parent_key"] = above["key"] if slot else None
            continue
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        above["n_children"] += 1
        above["n_leaves"] += node["n_leaves"]
        above["saved_tokens"] += node["saved_tokens"]
        node["parent_key" if "key" in above else "parent_conv_id"] = above["key" if "key" in above else "conv_id"]
    kinds = {"ends_sha256": pa.string(), "key": pa.string(), "parent_key": pa.string(), "line": pa.list_(pa.string())}
    names = [column.split()[0] for column in NODE_SCHEMA.split(", ")]
    return pa.Table.from_pylist(list(nodes.values()), pa.schema({n: kinds.get(n, pa.int64()) for n in names}))


def merged_upper_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that several shards share, with figures of the whole table."""
    nodes = stored(parts.groupBy("key").agg(*[getattr(F, how)(c).alias(c) for c, how in FIGURES.items()]), "upper_nodes")
    below = nodes.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_upper"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_upper", F.lit(0)))
    own = nodes.select(F.explode("line").alias("key"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = own.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes.drop("n_leaves", "saved_tokens", "line", "words", "n_upper").join(sums, "key")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, from the empty one (depth 0) on.

    conv_id: smallest conversation that begins so; depth: turns; parent_conv_id: conv_id of the
    beginning one turn shorter (none for the root); n_convs: conversations that begin so;
    n_children: different next turns; n_leaves: beginnings without next turn from here on;
    saved_tokens: words that need no second reading if each beginning from here on is read once;
    ends_sha256: hash of the comma-joined ids, in ascending order, of the conversations that end here.

    Turns are equal if role and text are; missing ones count as empty. Turns go by ``turn_col``,
    missing first, equal ones in a fixed order of their contents. Ids are whole numbers; turns
    without id are left out. ``members`` names further conversations, which have no turns; an
    empty table has no nodes. Texts are read whole; a conversation travels as 36 bytes a turn.
    Other columns are not read.
    """
    turns = turns.select(turns[conv_col].cast("long").alias("conv_id"), turns[turn_col].alias("turn"), turns[role_col].alias("role"),
                         turns[text_col].alias("text")).where("conv_id IS NOT NULL")
    ids = turns.select("conv_id")
    if members is not None:
        ids = ids.unionByName(members.select(members[conv_col].cast("long").alias("conv_id")).where("conv_id IS NOT NULL"))
    paths = with_shards(distinct_paths(conversation_paths(turns, ids.distinct())))
    nodes = stored(paths.groupBy("shard").applyInArrow(shard_nodes, NODE_SCHEMA), "trie_nodes")
    upper = stored(merged_upper_nodes(nodes.where("key IS NOT NULL")), "upper_nodes")
    names = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    known = nodes.where("key IS NULL AND parent_key IS NULL")
    joined = [part.drop("parent_conv_id").join(names, "parent_key", "left") for part in (nodes.where("key IS NULL AND parent_key IS NOT NULL"), upper)]
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")]
    return known.select(*columns).unionByName(joined[0].select(*columns)).unionByName(joined[1].select(*columns))
