"""Stupid-backoff scores of whole documents against all others.

Documents are dealt to blocks of bounded size. A block sends each distinct
n-gram once, with its count, to the part of the count table that owns its hash.
That part adds up the counts and tells every block that asked how often others have it. A word
as frequent as any thus costs one entry per block, not one per occurrence. From
three words on, a block asks only for n-grams whose beginning and end both stand in
other blocks, as the others cannot. Back in the block, counts join the n-grams of
each document, minus the document's own, and the scores add up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import keyed_schema
from sensorframe.llm.words import chain, word_hashes
from sensorframe.sources.tables import read_table

BLOCK_CHARS = 8_000_000
WORD = r"[^ \t\n\x0B\f\r]+"


def block_ngrams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """(keys, offsets): for n = 1 to ``order``, the key of the n-gram that ends in each word, 0 where there is none."""
    words, offsets = word_hashes(texts)
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = [chain(np.uint64(1), words)]
    for n in range(2, order + 1):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = chain(keys[-1][:-1] + np.uint64(n), words[1:])
        longer[place < n - 1] = 0
        keys.append(longer)
    return keys, offsets


def _owners(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the count table that owns each key; ascending keys have ascending owners."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the shuffle's compression removes the empty ones."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _squeezed(counts: np.ndarray) -> bytes:
    """Small numbers in few bits each; keys are as good as random and would not shrink."""
    return pa.compress(_packed(counts), codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return _unpacked(stream.read(), kind)


def block_totals(keys: list[np.ndarray], answers: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """(totals, shared) of a block's words, from the answers to what it has asked.

    ``totals`` has, for each order in ``keys``, how often the n-gram that ends in each word occurs
    in all documents. ``shared`` tells whether the next longer one may stand in other blocks.
    """
    answers = answers.sort_by([("n", "ascending"), ("owner", "ascending")])
    orders, totals, shared = answers["n"].to_numpy(), [], np.zeros(0, bool)
    for n, each in enumerate(keys, 1):
        total, other = np.zeros(len(each)), np.zeros(len(each), bool)
        held = np.flatnonzero(each != 0)
        _, which, own = np.unique(each[held], return_inverse=True, return_counts=True)
        total[held] = own[which]
        asked = held[shared[held]] if n > 2 else held
        if len(asked):
            found = np.concatenate([_restored(answers["others"][int(i)].as_py(), np.uint64) for i in np.flatnonzero(orders == n)])
            elsewhere = found[np.unique(each[asked], return_inverse=True)[1]]
            other[asked] = elsewhere > 0
            total[asked] += elsewhere
        totals.append(total)
        shared = other & np.append(False, other[:-1])[: len(other)]
    return totals, shared


def score_words(keys: list[np.ndarray], counts: list[np.ndarray], total: np.ndarray, alpha: float) -> np.ndarray:
    """Log-score of each word from the counts of the n-grams that end in it; 0 stands for unseen.

    The longest seen n-gram counts, relative to its beginning; each order given
    up costs a factor ``alpha``. A word seen nowhere scores as half an occurrence.
    """
    score, open_ = np.zeros(len(total)), np.ones(len(total), bool)
    for n in range(len(keys), 0, -1):
        exists = keys[n - 1] != 0
        seen = open_ & exists & (counts[n - 1] > 0)
        if n == 1:
            score[open_] += np.log(np.maximum(counts[0][open_], 0.5) / np.maximum(total[open_], 1))
            break
        at = np.flatnonzero(seen)
        score[at] += np.log(counts[n - 1][at] / np.maximum(counts[n - 2][at - 1], counts[n - 1][at]))
        open_ &= ~seen
        score[open_ & exists] += math.log(alpha)
    return score


def backoff_scores(docs: DataFrame, order: int = 3, alpha: float = 0.4, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: id, n_words, score, mean_score.

    ``score`` is the sum over all words of the log of their stupid-backoff score
    with n-grams up to ``order``, counted over all documents but the scored row.
    Texts without words, missing ones too, have 0 words, score 0 and no mean.
    Repeated rows count as documents each, so they raise each other's score.
    Rows without id are scored too. Other columns are not read.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    size = docs.agg(F.sum(F.length(text)), F.sum(F.regexp_count(text, F.lit(WORD)))).first()
    parts, all_words = max(1, math.ceil((size[0] or 0) / block_chars)), size[1] or 0
    rows = docs.select(F.pmod(F.xxhash64(docs[id_col]), F.lit(parts)).alias("block"), docs[id_col].alias("id"), text.alias("text"))
    sent = ["owner", "block", "n", "keys", "counts"]

    def questions(block: int, wanted: dict[int, np.ndarray]) -> pa.Table:
        """The distinct n-grams that a block sends to each owner, by their order."""
        out = []
        for n, each in wanted.items():
            distinct, times = np.unique(each, return_counts=True)
            owner = _owners(distinct, parts)
            cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=parts))
            out += [(int(owner[a]), block, n, _packed(np.diff(distinct[a:b], prepend=np.uint64(0))),
                     _squeezed(times[a:b].astype(np.uint32))) for a, b in zip(cuts, cuts[1:])]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                        sent)

    def ask(table: pa.Table) -> pa.Table:
        keys, _ = block_ngrams(table["text"].to_pylist(), min(order, 2))
        return questions(table["block"][0].as_py(), {n: each[each != 0] for n, each in enumerate(keys, 1)})

    def ask_longer(n: int):
        def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
            keys, _ = block_ngrams(texts["text"].to_pylist(), n)
            _, shared = block_totals(keys[:-1], answers)
            return questions(texts["block"][0].as_py(), {n: keys[-1][shared & (keys[-1] != 0)]})

        return run

    def answer(table: pa.Table) -> pa.Table:
        orders, others = table["n"].to_numpy(), [b""] * len(table)
        for n in range(1, order + 1):
            at = np.flatnonzero(orders == n)
            keys = [np.cumsum(_unpacked(table["keys"][int(i)].as_py(), np.uint64), dtype=np.uint64) for i in at]
            if keys:
                counts = np.concatenate([_restored(table["counts"][int(i)].as_py(), np.uint32) for i in at])
                distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
                elsewhere = np.bincount(which, counts, len(distinct))[which].astype(np.uint64) - counts
                for i, each in zip(at, np.split(elsewhere, np.cumsum([len(k) for k in keys])[:-1])):
                    others[i] = _squeezed(each)
        return pa.table([table["block"], table["n"], table["owner"], pa.array(others, pa.binary())], ["block", "n", "owner", "others"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, offsets = block_ngrams(texts["text"].to_pylist(), order)
        length = np.diff(offsets)
        row = np.repeat(np.arange(len(length)), length)
        counts, _ = block_totals(keys, answers)
        for each, total in zip(keys, counts, strict=True):
            mine = np.flatnonzero(each != 0)
            distinct, which = np.unique(each[mine], return_inverse=True)
            _, pair, own = np.unique(row[mine] * len(distinct) + which, return_inverse=True, return_counts=True)
            total[mine] -= own[pair]
        values = score_words(keys, counts, (all_words - length)[row].astype(float), alpha)
        upto = np.concatenate(([0], np.cumsum(values)))
        sums = upto[offsets[1:]] - upto[offsets[:-1]]
        return pa.table([texts["id"], pa.array(length), pa.array(sums), pa.array(sums / np.maximum(length, 1), mask=length == 0)],
                        ["id", "n_words", "score", "mean_score"])

    asked, answered = "owner long, block long, n int, keys binary, counts binary", "block long, n int, owner long, others binary"
    answers = rows.groupBy("block").applyInArrow(ask, asked).groupBy("owner").applyInArrow(answer, answered)
    for n in range(3, order + 1):
        longer = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask_longer(n), asked)
        answers = answers.unionByName(longer.groupBy("owner").applyInArrow(answer, answered))
    return (rows.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, keyed_schema(rows, "id", "n_words long, score double, mean_score double")).withColumnRenamed("id", id_col))


def backoff_scores_job(spark, folder: str) -> DataFrame:
    """How expected every document is, given all the others."""
    return backoff_scores(read_table(spark, folder, "documents"))
