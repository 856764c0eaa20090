"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

No piece reaches beyond a word and the spaces before it, so the piece lattice of a
text is a chain of word lattices. In each, forward Viterbi scores give the exact cost of every
way back to the start, and a search from the end that adds them up (A*) yields
the segmentations in order of score. The best segmentations of the text join
those of its words. Distinct words are solved once per block of documents.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import keyed_schema
from sensorframe.llm.words import text_slices, word_powers
from sensorframe.sources.tables import read_table

SPACE = "▁"
LINK = re.compile("\n|▁+[^▁\n]*|[^▁\n]+")
KNOWN_WORDS = 1_000_000
LONG_WORD = 48
BATCH_CHARS = 200_000


class Solved(NamedTuple):
    """The best segmentation of a word, its score, and the loss of the next best (or infinity)."""

    ids: list[int]
    score: float
    loss: float


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


class PieceLattice:
    """Scores segmentations of words.

    A vocabulary of merges has ranks, not probabilities, so a piece of rank r
    scores -log(r + 1) - log(H), after Zipf's law, with H the harmonic sum over
    the vocabulary. A character outside the vocabulary is one step of its UTF-8
    bytes, ten below the lowest score.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocab = SentencePieceProcessor(model_proto=model)
        size = vocab.get_piece_size()
        self.names = [vocab.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.names[i][1:-1], 16): i for i in range(size) if vocab.is_byte(i)}
        self.raw = [name.encode("utf-8", "surrogatepass") for name in self.names]
        for b, i in self.bytes.items():
            self.raw[i] = bytes([b])
        usable = [i for i in range(size) if not (vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i))
                  and SPACE not in self.names[i].strip(SPACE)]
        usable.sort(key=lambda i: (-vocab.get_score(i), i))
        norm = math.log(sum(1 / (r + 1) for r in range(len(usable))))
        self.pieces = {self.names[i]: (i, -math.log(r + 1) - norm) for r, i in enumerate(usable)}
        self.unknown = -math.log(len(usable)) - norm - 10
        self.longest = max(map(len, self.pieces))
        self.stems = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        ranked = [(self._hash(name), i, score) for name, (i, score) in self.pieces.items()]
        ranked.sort()
        self.hashes = np.array([h for h, _, _ in ranked], np.uint64)
        self.piece_ids = np.array([i for _, i, _ in ranked], np.int32)
        self.piece_scores = np.array([s for _, _, s in ranked])
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slots(self.hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    @staticmethod
    def _hash(piece: str) -> int:
        up, _ = word_powers(64)
        return int(((_codes(piece) + np.uint64(1)) * up[: len(piece)]).sum(dtype=np.uint64))

    def edges(self, word: str) -> list[list[tuple[int, float]]]:
        """For every end position, the (start, score) of the pieces that end there."""
        get, stems, n = self.pieces.get, self.stems, len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for i in range(n):
            if word[i] not in self.pieces:
                ends[i + 1].append((i, self.unknown))
            for j in range(i + 1, min(n, i + self.longest) + 1):
                part = word[i:j]
                if part not in stems:
                    break
                if (found := get(part)) is not None:
                    ends[j].append((i, found[1]))
        return ends

    @staticmethod
    def forward(ends: list[list[tuple[int, float]]]) -> tuple[list[float], list[int]]:
        """Viterbi: best score from the start to each position, and the position before it."""
        best, back = [0.0], [0]
        for into in ends[1:]:
            top, at = -math.inf, 0
            for i, s in into:
                if best[i] + s > top:
                    top, at = best[i] + s, i
            best.append(top)
            back.append(at)
        return best, back

    def ids(self, word: str, cuts: list[int]) -> list[int]:
        out = []
        for i, j in zip(cuts, cuts[1:]):
            found = self.pieces.get(word[i:j])
            out += [found[0]] if found else [self.bytes[b] for b in word[i:j].encode("utf-8", "surrogatepass")]
        return out

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """Up to ``n`` segmentations of ``word`` as (score, ids), best first; equal scores go by their cuts."""
        ends = self.edges(word)
        best, _ = self.forward(ends)
        queue, out = [(-best[-1], (len(word),), 0.0)], []
        while queue and len(out) < n:
            estimate, cuts, done = heapq.heappop(queue)
            if cuts[0] == 0:
                out.append((-estimate, self.ids(word, list(cuts))))
                continue
            for i, s in ends[cuts[0]]:
                heapq.heappush(queue, (-(done + s + best[i]), (i, *cuts), done + s))
        return out

    def solve(self, word: str) -> Solved:
        """Best segmentation and the loss of the second best: the cheapest detour by any edge off the best path."""
        ends = self.edges(word)
        best, back = self.forward(ends)
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(back[cuts[-1]])
        cuts.reverse()
        after = [-math.inf] * len(word) + [0.0]
        second = -math.inf
        for j in range(len(word), 0, -1):
            tail = after[j]
            for i, s in ends[j]:
                if tail + s > after[i]:
                    after[i] = tail + s
                if i != back[j] and best[i] + s + tail > second:
                    second = best[i] + s + tail
        return Solved(self.ids(word, cuts), best[-1], best[-1] - second)

    def _edges_of(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(at, length, piece) of every piece that occurs inside a word; ``ends`` tells where each character's word ends."""
        up, down = word_powers(len(codes) + 1)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[: len(codes)], dtype=np.uint64)))
        found, room = [], ends - np.arange(len(codes))
        for n in range(1, self.longest + 1):
            at = np.flatnonzero(room >= n)
            hashes = (total[at + n] - total[at]) * down[at]
            some = self.maybe[self._slots(hashes)]
            at, hashes = at[some], hashes[some]
            piece = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            real = self.hashes[piece] == hashes
            found.append((at[real], np.full(real.sum(), n), piece[real]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def solve_many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, counts, scores, losses) of many words: ``solve`` on all of them at once, position by position."""
        size = np.array([len(w) for w in words])
        first, rank = np.cumsum(size) - size, np.arange(len(words))
        word = np.repeat(rank, size)
        at, length, piece = self._edges_of(_codes("".join(words)), np.repeat(first + size, size))
        score, start = self.piece_scores[piece], at + word[at]  # a word of n characters has n + 1 positions
        end, node = start + length, first + rank
        best, after = np.zeros(size.sum() + len(words)), np.zeros(size.sum() + len(words))
        back = np.zeros(len(best), np.int64)
        for value, near, far, depth in ((best, start, end, end - node[word[at]]),
                                        (after, end, start, (node + size)[word[at]] - start)):
            order = np.argsort((depth << 40) + (far << 8) - length)
            steps = np.searchsorted(depth[order], np.arange(1, size.max() + 2))
            for lo, hi in zip(steps, steps[1:]):
                edges = order[lo:hi]
                sums, to = value[near[edges]] + score[edges], far[edges]
                heads = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
                top = np.maximum.reduceat(sums, heads)
                value[to[heads]] = top
                if value is best:
                    won = np.flatnonzero(sums == np.repeat(top, np.diff(np.append(heads, len(to)))))[::-1]
                    back[to[won]] = edges[won]
        whole = best[node + size]
        detours = np.full(len(words), -np.inf)
        off = np.flatnonzero(back[end] != np.arange(len(end)))
        np.maximum.at(detours, word[at[off]], best[start[off]] + score[off] + after[end[off]])
        here, left, cuts = node + size, rank, []
        while len(left):
            edge = back[here]
            cuts.append(edge)
            more = start[edge] > node[left]
            here, left = start[edge][more], left[more]
        used = np.concatenate(cuts)
        used = used[np.argsort(at[used])]
        return self.piece_ids[piece[used]], np.bincount(word[at[used]], minlength=len(words)), whole, whole - detours


    def decode(self, ids: list[int]) -> str:
        """The text whose pieces these are."""
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "surrogatepass").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def split_words(text: str) -> list[str]:
    """The links of a text's lattice: words with the spaces before them, line feeds, and words right after those."""
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return LINK.findall(SPACE + text.replace(" ", SPACE))
    marked = (SPACE + text.replace(SPACE, " ")).replace(" ", " " + SPACE).replace("\n", " \n ")
    return [w for w in marked.split(" ") if w]


class WordTable:
    """Solved words by number: where their ids lie, how many there are, their score and loss."""

    def __init__(self, lattice: PieceLattice):
        self.lattice = lattice
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.options: dict[str, list[tuple[float, np.ndarray]]] = {}
        self.ids = np.zeros(0, np.int32)
        self.count, self.first = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.score, self.loss = np.zeros(0), np.zeros(0)

    def _append(self, words: list[str], ids: np.ndarray, count: np.ndarray, score: np.ndarray, loss: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))
        self.ids, self.count = np.concatenate((self.ids, ids)), np.concatenate((self.count, count))
        self.score, self.loss = np.concatenate((self.score, score)), np.concatenate((self.loss, loss))

    def ranked(self, word: str, n: int) -> list[tuple[float, np.ndarray]]:
        """(loss against the first, ids) of the ``n`` best segmentations of a known word; the first is the one in the table."""
        if (known := self.options.get(word)) is None:
            k = self.number[word]
            best = self.ids[self.first[k]:self.first[k] + self.count[k]]
            found = [(score, np.array(ids, np.int32)) for score, ids in self.lattice.n_best(word, n)]
            others = [(found[0][0] - score, ids) for score, ids in found if not np.array_equal(ids, best)]
            known = self.options[word] = [(0.0, best), *others][:n]
        return known

    def learn(self, words: set[str]) -> None:
        """Solve the words not seen yet; long ones and those with characters outside the vocabulary one by one."""
        known = self.lattice.pieces.keys()
        plain, odd = [], []
        for w in words - self.number.keys():
            (plain if len(w) < LONG_WORD and known >= set(w) else odd).append(w)
        for lo, hi in text_slices(plain, BATCH_CHARS):
            self._append(plain[lo:hi], *self.lattice.solve_many(plain[lo:hi]))
        if odd:
            solved = [self.lattice.solve(w) for w in odd]
            self._append(odd, np.array([i for s in solved for i in s.ids], np.int32), np.array([len(s.ids) for s in solved]),
                         np.array([s.score for s in solved]), np.array([s.loss for s in solved]))


def _further(table: WordTable, words: list[str], loss: np.ndarray, total: float, n: int
             ) -> tuple[list[float], list[list[tuple[int, int]]]]:
    """(scores, changes) of the ``n`` best segmentations of a text, from the words that lose least by a change."""
    close = np.argpartition(loss, n - 2)[: n - 1] if len(loss) >= n > 1 else np.arange(len(loss) if n > 1 else 0)
    close = [int(i) for i in close if loss[i] < math.inf]
    losses = [[lost for lost, _ in table.ranked(words[i], n)] for i in close]
    start = (0,) * len(close)
    queue, scores, changes, seen = [(0.0, start)], [], [], {start}
    while queue and len(scores) < n:
        lost, ranks = heapq.heappop(queue)
        scores.append(total - lost)
        changes.append([(close[k], r) for k, r in enumerate(ranks) if r])
        for k, r in enumerate(ranks):
            longer = (*ranks[:k], r + 1, *ranks[k + 1:])
            if r + 1 < len(losses[k]) and longer not in seen:
                seen.add(longer)
                heapq.heappush(queue, (lost - losses[k][r] + losses[k][r + 1], longer))
    return scores, changes


def _exchanged(ids: np.ndarray, at: np.ndarray, swaps: dict[int, np.ndarray]) -> np.ndarray:
    """A text's ``ids`` with other pieces for some of its words; word i has those from ``at[i]`` to ``at[i + 1]``."""
    parts, lo = [], at[0]
    for word in sorted(swaps):
        parts += [ids[lo:at[word]], swaps[word]]
        lo = at[word + 1]
    return np.concatenate([*parts, ids[lo:at[-1]]])


def segment_texts(table: WordTable, texts: list[str | None], n: int
                  ) -> tuple[np.ndarray, np.ndarray, list[tuple[list[float], list[list[tuple[int, int]]], list[np.ndarray]]]]:
    """(ids, counts, further) of a block of texts.

    ``ids`` joins the best segmentations, ``counts`` has their lengths, and
    ``further`` the scores of the ``n`` best of each text, the (word, rank)
    pairs in which they depart from the best, and the ids of all but the best;
    words count from 0.
    """
    if len(table.number) > KNOWN_WORDS:
        table.clear()
    split = [split_words(t or "") for t in texts]
    table.learn(set().union(*split))
    sizes = np.array([len(w) for w in split], np.int64)
    number = np.fromiter(map(table.number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    count, ends = table.count[number], np.cumsum(sizes)
    upto = np.concatenate(([0], np.cumsum(count)))
    ids = table.ids[np.arange(upto[-1]) + np.repeat(table.first[number] - upto[:-1], count)]
    further = []
    for words, hi in zip(split, ends.tolist(), strict=True):
        lo = hi - len(words)
        mine = number[lo:hi]
        scores, changes = _further(table, words, table.loss[mine], float(table.score[mine].sum()), n)
        others = [_exchanged(ids, upto[lo:hi + 1], {w: table.options[words[w]][r][1] for w, r in option}) for option in changes[1:]]
        further.append((scores, changes, others))
    return ids, upto[ends] - upto[ends - sizes], further


def _offsets(counts: Sequence[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts))).astype(np.int32)


def segment(docs: DataFrame, model_file: str, n: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ids, others, scores, changes, restored.

    ``ids`` is the best segmentation of the whole text and ``others`` has the
    next best ones, whole as well. ``scores`` has the log-scores of all these
    ``n``, and ``changes`` tells in which of them (``option``)
    which ``word`` takes its own next-best segmentation ``rank``, all from 0. Fewer than
    ``n`` come back if the text has no more. ``restored`` tells whether ``ids`` decode to the text. Missing and empty texts have no
    ids and one segmentation of score 0. Repeated rows are segmented each;
    other columns are not read.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    change = pa.list_(pa.struct([("option", pa.int32()), ("word", pa.int32()), ("rank", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(PieceLattice(model))
        decode = table.lattice.decode
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in text_slices(texts):
                ids, counts, further = segment_texts(table, texts[lo:hi], n)
                offsets = _offsets(counts)
                others = [found for _, _, more in further for found in more]
                pieces = pa.ListArray.from_arrays(_offsets(list(map(len, others))), np.concatenate([ids[:0], *others]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(offsets, ids),
                    pa.ListArray.from_arrays(_offsets([len(more) for _, _, more in further]), pieces),
                    pa.array([scores for scores, _, _ in further], pa.list_(pa.float64())),
                    pa.array([[{"option": o, "word": w, "rank": r} for o, c in enumerate(changes) for w, r in c] for _, changes, _ in further], change),
                    pa.array([decode(ids[a:b].tolist()) == (text or "") for text, a, b in zip(texts[lo:hi], offsets, offsets[1:])], pa.bool_())],
                    ["id", "ids", "others", "scores", "changes", "restored"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, keyed_schema(
        rows, "id", "ids array<int>, others array<array<int>>, scores array<double>, changes array<struct<option:int,word:int,rank:int>>, restored boolean")).withColumnRenamed("id", id_col)


def join_pieces(segmented: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """(id, text): the text that each row's ``ids`` stand for; missing ids give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model)
        for batch in batches:
            texts = [lattice.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = segmented.select(segmented[id_col].alias("id"), "ids")
    return rows.mapInArrow(run, keyed_schema(rows, "id", "text string")).withColumnRenamed("id", id_col)


def segment_job(spark, folder: str) -> DataFrame:
    """The four best segmentations of every document."""
    found = segment(read_table(spark, folder, "documents"),
                    os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "others", "scores", "changes", "restored")
