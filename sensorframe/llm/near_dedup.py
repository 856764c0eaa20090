"""Near-duplicate texts by a chosen-path set similarity join.

Every document is a set of word shingles with a signature of minwise tokens.
Independent trees branch the documents again and again by the token at a
random place of the signature, until few share a node; similar sets stay
together all the way in most trees. Small nodes are compared exhaustively by
signature. What may be similar is joined into candidate groups, in which full
sets confirm every link. Equal sets are one document until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.components import connected_components
from sensorframe.llm.storage import SENT_IDS, of_ids, stored
from sensorframe.llm.words import chain, mix, text_slices, word_hashes
from sensorframe.operators.joins import broadcast_if_small
from sensorframe.sources.tables import read_table

TOKENS = 64
DOUBT = 0.18  # four standard deviations of a similarity estimated from 64 tokens
PIVOTS = 24
ALIKE = 0.7  # share of a node that stays together when its members are near-duplicates
FORKED = 35  # percent of nodes that branch by two tokens
_FACTORS = np.random.default_rng(7).integers(1, 2**62, TOKENS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word sequences; of all its words if they are fewer."""
    words, offsets = word_hashes(texts)
    joined = words
    for n in range(1, width):
        joined = np.append(chain(joined[:-1], words[n:]), np.zeros(1, np.uint64))[: len(words) - n] if len(words) > n else joined[:0]
    out = []
    for a, b in zip(offsets, offsets[1:]):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            whole = words[a:a + 1]
            for w in words[a + 1:b]:
                whole = chain(whole, w)
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, set0, set1, tokens): size, identity and minwise tokens of each row's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in text_slices(texts):
                sets = shingle_sets(texts[lo:hi], width)
                size = np.array([len(s) for s in sets])
                some = np.flatnonzero(size)
                tokens = np.zeros((len(sets), TOKENS), np.uint32)
                identity = np.zeros((2, len(sets)), np.uint64)
                if len(some):
                    every, starts = np.concatenate(sets), (np.cumsum(size) - size)[some]
                    identity[0, some] = np.add.reduceat(mix(every), starts)
                    identity[1, some] = np.bitwise_xor.reduceat(mix(every + np.uint64(1)), starts)
                    for k, factor in enumerate(_FACTORS):
                        tokens[some, k] = np.minimum.reduceat((every * factor >> np.uint64(32)).astype(np.uint32), starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.array(size, pa.int64()), *[pa.array(i.view(np.int64)) for i in identity],
                    pa.array([t.tobytes() for t in tokens], pa.binary())], ["id", "n", "set0", "set1", "tokens"])

    return docs.mapInArrow(run, "id long, n long, set0 long, set1 long, tokens binary")


def _token(tree: Column, level: int, fork: Column) -> Column:
    """The signature token by which a tree branches at a level; ``fork`` tells the two of a forked node apart."""
    place = F.pmod(F.xxhash64(tree, F.lit(level), fork), F.lit(TOKENS))
    return F.substring(F.col("tokens"), (place * 4 + 1).cast("int"), F.lit(4))


def _split_large(rows: DataFrame, key: str, most: int, salt: Column) -> DataFrame:
    """Groups of more than ``most`` rows (column ``size``) in random parts that share about PIVOTS rows.

    The shared rows tie the parts together again; other groups stay as they are.
    """
    parts = F.ceil(F.col("size") / most)
    pivot = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < F.lit(PIVOTS * float(1 << 40)) / F.col("size")
    mine = F.array(F.pmod(F.xxhash64("id", salt), parts))
    part = F.when(parts == 1, F.array(F.lit(0).cast("long"))).when(pivot, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(mine)
    return rows.withColumn("part", F.explode(part)).withColumn(key, F.xxhash64(key, "part")).drop("part", "size")


def _small_nodes(sets: DataFrame, trees: int, leaf: int, depth: int) -> DataFrame:
    """(node, id): documents that share a node of at most about ``leaf`` of them in some tree.

    Branching ends early where it no longer parts a node: its members are alike. Below
    the root some nodes fork: their documents follow two tokens. That makes up for the
    similar pairs which part at every level, so deep trees find as many as flat ones.
    """
    branch = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    rows = sets.select("id", "tokens", branch.alias("tree")).select(
        "id", "tree", F.xxhash64("tree", _token(F.col("tree"), 0, F.lit(0))).alias("node"), F.lit(2**62).alias("before"))
    leaves = None
    for level in range(1, depth + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(rows.join(sizes, "node"), "nodes")
        ended = (F.col("size") <= leaf) | (F.col("size") > ALIKE * F.col("before")) | F.lit(level == depth)
        done = _split_large(rows.where(ended).drop("before"), "node", leaf, F.col("tree")).select("node", "id")
        leaves = done if leaves is None else leaves.unionByName(done)
        large = rows.where(~ended)
        if large.isEmpty():
            break
        forks = F.when(F.pmod(F.xxhash64("node", F.lit(level)), F.lit(100)) < FORKED, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        rows = large.drop("before").withColumn("fork", F.explode(forks)).join(sets.select("id", "tokens"), "id").select(
            "id", "tree", F.xxhash64("node", "fork", _token(F.col("tree"), level, F.col("fork"))).alias("node"), F.col("size").alias("before"))
    return leaves


def _lowest_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index in the component of each of ``size`` nodes with edges a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _stars(ids: np.ndarray, label: np.ndarray) -> pa.Table:
    """Edges from every node to the first of its component."""
    off = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": pa.array(ids[off], pa.int64()), "b": pa.array(ids[label[off]], pa.int64())})


def _compare_signatures(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("id", "ascending")])
        node, ids = table["node"].to_numpy(), table["id"].to_numpy()
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS)
        left, right, at, step = [], [], np.arange(len(node)), 1
        while len(at := at[at + step < len(node)]) and len(at := at[node[at] == node[at + step]]):
            for few in np.array_split(at, len(at) // 20_000 + 1):
                near = few[(tokens[few] == tokens[few + step]).mean(axis=1) >= least]
                left.append(near)
                right.append(near + step)
            step += 1
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        return _stars(ids, _lowest_labels(a, b, len(ids)))

    return run


def exact_links(sets: list[np.ndarray], percent: int, leads: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of sets with i < ``leads`` and 100 * intersection >= percent * union."""
    size = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts, held = np.cumsum(size) - size, np.zeros(codes.max() + 1, bool)
    left, right = [], []
    for i in range(min(leads, len(sets) - 1)):
        mine = codes[starts[i]:starts[i] + size[i]]
        held[mine] = True
        common = np.add.reduceat(held[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1], dtype=np.int64)
        held[mine] = False
        linked = np.flatnonzero(100 * common >= percent * (size[i] + size[i + 1:] - common)) + i + 1
        left.append(np.full(len(linked), i))
        right.append(linked)
    return np.concatenate(left), np.concatenate(right)


def _confirm(width: int, percent: int):
    """Links of the rows that lead with all rows of their group; ``hub`` is the row with the most links there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("candidate", "ascending"), ("lead", "descending"), ("id", "ascending")])
        group, ids, lead = (table[c].to_numpy() for c in ("candidate", "id", "lead"))
        cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                sets = shingle_sets(table["text"].slice(a, b - a).to_pylist(), width)
                left, right = exact_links(sets, percent, int(lead[a:b].sum()))
                stars = _stars(ids[a:b], _lowest_labels(left, right, b - a))
                hub = ids[a + np.bincount(np.append(left, right), minlength=b - a).argmax()]
                out.append(stars.append_column("hub", pa.array(np.full(len(stars), hub), pa.int64())))
        return pa.concat_tables(out) if out else _stars(ids[:0], group[:0]).append_column("hub", pa.array([], pa.int64()))

    return run


def _dealt(rows: DataFrame, key: str, total: int, each: int) -> DataFrame:
    """Rows with a column ``deal`` that keeps a key together, in batches of about ``each`` rows."""
    return rows.withColumn("deal", F.pmod(F.xxhash64(key), F.lit(max(1, total // each))))


def _links(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b, hub): exact links inside groups of (candidate, id, lead)."""
    size = groups.count()
    full = texts.join(broadcast_if_small(_dealt(groups, "candidate", size, 3_000), SENT_IDS), "id")
    return stored(full.groupBy("deal").applyInArrow(_confirm(width, percent), "a long, b long, hub long"), "links")


def _facing(leads: DataFrame, members: DataFrame, most: int) -> DataFrame:
    """Groups in which each of ``leads`` meets every member of its candidate group, at most about ``most`` of both in one."""
    sizes = [rows.groupBy("candidate").agg(F.ceil(F.count("*") / most).alias(name)) for rows, name in ((leads, "down"), (members, "across"))]
    blocks = sizes[0].join(sizes[1], "candidate")

    def dealt(rows: DataFrame, own: str, other: str, lead: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.join(blocks, "candidate").select("candidate", "id", F.pmod(F.xxhash64("id"), F.col(own)).alias(own), every.alias(other), F.lit(lead).alias("lead"))

    both = dealt(leads, "down", "across", True).unionByName(dealt(members, "across", "down", False))
    return stored(both.select(F.xxhash64("candidate", "down", "across").alias("candidate"), "id", "lead"), "facing")


def _crowd_components(links: DataFrame, crowds: DataFrame, texts: DataFrame, width: int, percent: int, most: int) -> DataFrame:
    """(id, component) by all links, those that the parts of a crowd could not show included.

    Texts with many links in their part, such as an original among its edited
    copies, meet their whole crowd first. What is then still apart from the
    largest component of its crowd meets the whole crowd too, so that no pair of
    different components stays uncompared.
    """
    hubs = crowds.join(links.select(F.col("hub").alias("id")).distinct(), "id", "left_semi")
    links = links.unionByName(_links(_facing(hubs, crowds, most), texts, width, percent))
    found = connected_components(links.select("a", "b"))
    within = crowds.join(found, "id", "left").select("candidate", "id", F.coalesce("component", "id").alias("component"))
    sizes = within.groupBy("candidate", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("candidate").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    apart = stored(within.join(largest, "candidate").where("component != largest").select("candidate", "id"), "apart")
    if apart.isEmpty():
        return found
    rest = _links(_facing(apart, crowds, most), texts, width, percent)
    return connected_components(links.unionByName(rest).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text",
                    trees: int = 12, leaf: int = 200, depth: int = 8, group_rows: int = 500) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    Two texts are linked when the intersection of their sets of ``width``-word
    shingles is at least ``percent`` of the union; a component is named after
    its smallest id, the one row kept. Texts with fewer words are one shingle;
    texts without words, missing ones too, link to nothing. Rows repeated with one
    id share a component. Rows without id link to nothing, have no component
    and are kept. Other columns are not read.

    Pairs are found by chance, but seldom missed: all of 1,500 pairs at 84 % were
    found among texts that share half of their words. Candidate groups of more than ``group_rows`` are compared in random
    parts first; then every text that is not yet in the largest component of its
    group is compared with the whole group, which takes time in proportion to
    the number of such texts times the size of the group.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    sketches = stored(_sketches(rows, width), "sketches")
    known = ["set0", "set1", "n"]
    sets = stored(sketches.where("n > 0 and id is not null").groupBy(*known).agg(
        F.min("id").alias("id"), F.min("tokens").alias("tokens")), "sets")
    leaves = stored(_small_nodes(sets, trees, leaf, depth), "leaves")
    maybe = _dealt(leaves, "node", leaves.count(), 30_000).join(sets.select("id", "tokens"), "id")
    loose = maybe.groupBy("deal").applyInArrow(_compare_signatures(percent / 100 - DOUBT), "a long, b long")
    groups = connected_components(stored(loose, "similar")).withColumnRenamed("component", "candidate")
    sizes = groups.groupBy("candidate").agg(F.count("*").alias("size"))
    crowded = groups.join(sizes, "candidate")
    parts = _split_large(crowded, "candidate", group_rows, F.lit(0)).unionByName(
        _split_large(crowded.where(F.col("size") > group_rows), "candidate", group_rows, F.lit(1)))
    parts = stored(parts, "candidates")
    texts = stored(of_ids(rows, parts, "id").dropDuplicates(["id"]), "candidate_texts")
    links = _links(parts.withColumn("lead", F.lit(True)), texts, width, percent)
    crowds = crowded.where(F.col("size") > group_rows).select("candidate", "id")
    if crowds.isEmpty():
        found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    else:
        found = _crowd_components(links, stored(crowds, "crowds"), texts, width, percent, 4 * group_rows)
    named = sets.join(found, "id", "left").select(*known, F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.drop("tokens").join(named, known, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85, width=3)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; all columns stay, whatever their names.

    Rows without id and texts without words stay. Rows repeated with one id stay or go together.
    """
    judged = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    return of_ids(docs, judged.where(~F.col("kept")).select(F.col(id_col).alias("id")), id_col, "left_anti")
