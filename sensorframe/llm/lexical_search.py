"""Ranked lexical search: the documents that match each of a set of texts best.

Documents are reduced to postings of the terms that are asked for. Each task then
marks, for every item, which of the item's terms each of its documents holds, one
bit a term, and groups the documents by that mask. A mask bounds the score of its
whole group, so groups are scored from the highest bound down until no later group
can reach the item's best documents so far. The tasks' best rows merge at the end.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.ranking import top_rows
from sensorframe.llm.storage import stored
from sensorframe.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
PIECE_CHARS = 1 << 20
ITEM_BYTES = 8 << 20
FIRST_SCORED = 64


def term_counts(text: str | None) -> Counter[str]:
    """How often each term stands in ``text``; only A-Z are folded to lower case.

    Long texts are read in pieces that end between terms.
    """
    text, counts, at = text or "", Counter(), 0
    while at < len(text):
        gap = GAP.search(text, at + PIECE_CHARS)
        end = gap.start() if gap else len(text)
        counts.update(TERM.findall(text, at, end))
        at = end
    folded = Counter()
    for term, n in counts.items():
        folded[term.lower() if term.isascii() else term.translate(LOWER)] += n
    return folded


def postings(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """(id, n_terms, terms, counts) of every row of ``docs`` (id, text) that has a term.

    ``terms`` lists the numbers of those terms that ``numbers`` knows, ``counts``
    how often each occurs; ``n_terms`` counts all terms with their repeats.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = term_counts(text.as_py())
                known = [(numbers[t], n) for t, n in found.items() if t in numbers]
                sizes.append(found.total())
                terms.append([t for t, _ in known])
                counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(read, "id long, n_terms long, terms array<int>, counts array<long>").where("n_terms > 0")


class Item(NamedTuple):
    """A text that is looked for: its distinct terms and the weight of each times its repeats."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


class Shard:
    """Postings of some documents, by document and by term, with the impact of every posting."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, all_terms: int):
        self.ids, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        terms, counts = batch.column(2), batch.column(3).flatten().to_numpy()
        self.starts = terms.offsets.to_numpy() - terms.offsets[0].as_py()
        self.terms = terms.flatten().to_numpy()
        long = 100 - 75 + 75 * sizes * n_docs // all_terms
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * long[doc])
        by_term = np.argsort(self.terms, kind="stable")
        self.term_docs, self.sorted_terms, self.term_impacts = doc[by_term], self.terms[by_term], self.impacts[by_term]

    def groups(self, item: Item) -> tuple[np.ndarray, np.ndarray]:
        """Documents that share a term with ``item``, from the highest bound of their mask down, and these bounds."""
        first, last = (np.searchsorted(self.sorted_terms, item.terms, side) for side in ("left", "right"))
        held = np.flatnonzero((last > first) & (item.weights > 0))
        masks = np.zeros((len(self.ids), max(1, -(-len(held) // 64))), np.uint64)
        most = np.zeros(len(held), np.int64)
        for bit, t in enumerate(held):
            here = slice(first[t], last[t])
            masks[self.term_docs[here], bit // 64] |= np.uint64(1 << bit % 64)
            most[bit] = item.weights[t] * self.term_impacts[here].max()
        docs = np.flatnonzero(masks.any(axis=1))
        if masks.shape[1] == 1:
            distinct, group = np.unique(masks[docs, 0], return_inverse=True)
            distinct = distinct[:, None]
        else:
            distinct, group = np.unique(masks[docs], axis=0, return_inverse=True)
        bounds = np.zeros(len(distinct), np.int64)
        for bit, top in enumerate(most):
            bounds += np.where(distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1), top, 0)
        by_doc = bounds[group.ravel()]
        order = np.lexsort((group.ravel(), -by_doc))
        return docs[order], by_doc[order]

    def scores(self, docs: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` where ``value`` has the weight of every term."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        total = np.concatenate(([0], np.cumsum(value[self.terms[at]] * self.impacts[at])))
        return total[ends] - total[ends - sizes]


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_shard(shard: Shard, item: Item, value: np.ndarray, best: tuple[np.ndarray, np.ndarray],
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids, scores) of ``item`` after the documents of ``shard`` have been considered."""
    value[item.terms] = item.weights
    docs, bounds = shard.groups(item)
    at, step = 0, max(k, FIRST_SCORED)
    while at < len(docs) and (len(best[1]) < k or bounds[at] >= best[1][-1]):
        here = docs[at:at + step]
        scores = shard.scores(here, value)
        best = best_of(np.concatenate((best[0], shard.ids[here])), np.concatenate((best[1], scores)), k)
        at, step = at + step, 2 * step
    value[item.terms] = 0
    return best


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """``lexical_search`` for items that fit in memory, given as rows (item_id, text)."""
    asked = [(row.item_id, term_counts(row.text)) for row in rows]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(c for _, c in asked))))}
    held = stored(postings(docs, numbers), "postings")
    n_docs, all_terms = held.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    spread = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = np.zeros(len(numbers) + 1, np.int64)
    for term, df in spread.collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    items = []
    for item_id, counts in asked:
        terms = np.array([numbers[t] for t in counts], np.int64)
        items.append(Item(item_id, terms, weight[terms] * np.array(list(counts.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not items:
            return
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        value = np.zeros(len(weight), np.int64)
        for batch in batches:
            if batch.num_rows:
                shard = Shard(batch, n_docs, all_terms)
                best = [search_shard(shard, item, value, b, k) for item, b in zip(items, best, strict=True)]
        owners = np.repeat([item.item_id for item in items], [len(ids) for ids, _ in best]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(owners), *(pa.array(np.concatenate(x)) for x in zip(*best, strict=True))],
                                         ["item_id", "doc_id", "score"])

    return held.where("id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best.

    Terms are runs of ASCII letters and digits and of any other characters beyond
    ASCII, with A-Z as a-z. A document scores for each term of the item, repeats
    included: rare terms count more, further occurrences ever less, and long
    documents need more of them. Scores are whole numbers, so every cluster returns
    the same ones; equal scores rank by ascending id, and only scores above 0 count.

    Ids are whole numbers. Missing and empty texts have no terms: such documents are
    not counted, such items find nothing. Documents without id count in the
    statistics but cannot be named; items without id are left out. Repeated document
    rows rank each for itself; items repeated with id and text are answered once, and
    several texts of one id as one text. Texts are read whole, however long. Items are
    taken in blocks of about ITEM_BYTES of text, with one pass over the documents for
    each. Other columns are not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    asked = (items.select(items[item_col].cast("long").alias("item_id"), items[item_text_col].alias("text"))
             .where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
             .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = [_search_block(rows, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect(), k)
             for b in range(blocks)]
    best = top_rows(reduce(DataFrame.unionByName, found).where("score > 0"), "item_id", [F.desc("score"), F.asc("doc_id")], "doc_id", k)
    return best.select("item_id", "rank", "doc_id", "score")


def find_benchmark_items_job(spark, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, where its text may have leaked into the corpus."""
    return lexical_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
