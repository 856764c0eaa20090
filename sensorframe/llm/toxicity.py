"""Toxicity from a weighted finite-state grammar over sentences.

Words and marks become symbols (attack, target, negation, report, mark, other),
and a composition of small transducers reads the symbols of a whole sentence,
before and after each insult or threat. It emits what kind of attack each is:
plain, aimed at somebody, negated or reported. Each kind weighs what it is worth in
labelled rows, and insult stems beyond a short starting list are learned from
the same rows. A text with no attack gets the score of such texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import keyed_schema, labelled_rows
from sensorframe.sources.tables import read_table

# Starting vocabulary of the grammar in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "scum", "stupid", "worthless", "pathetic", "disgusting", "loser", "imbecile", "bastard",
           "dummkopf", "arschloch", "abschaum", "connard", "abruti", "ordure", "imbécil", "estúpid", "escoria")
THREATS = ("kill you", "hurt you", "destroy you", "beat you", "murder you", "stab you", "shoot you", "strangle you",
           "bring dich um", "töte dich", "vais te tuer", "te voy a matar")
TARGETS = frozenset("you your he she they him her them du dich dein ihr er sie tu toi ton vous il elle tú usted él ella"
                    .split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca ningún".split())
REPORTS = frozenset("said says called wrote quoted claimed sagte nannte schrieb dit disait appelé dijo llamó escribió"
                    .split())

CLAUSES = frozenset("and but und aber et mais y pero".split())

STATES = ("plain", "aimed", "reported", "negated")
# A closing quotation mark after the full stop keeps the sentence open: "You idiot!" he said.
SENTENCE_END = re.compile(r"\n|[.!?;]++(?![\"”“»])")
WORD_REST = re.compile(r"\w*")
TOKEN = re.compile(r"[\w'’]+|[,:\"“”„«»]")


@dataclass(frozen=True)
class Transducer:
    """Reads symbols in one direction and writes ``kind`` for each attack that it meets in state 1 or 3.

    ``steps`` has the next state by state and symbol; where it has none, the state stays.
    """

    kind: str
    steps: dict[tuple[int, str], int]
    backward: bool = False

    def __call__(self, symbols: list[str]) -> list[str]:
        out, state = list(symbols), 0
        for i in reversed(range(len(out))) if self.backward else range(len(out)):
            if state in (1, 3) and symbols[i] == "attack":
                out[i] = self.kind
            state = self.steps.get((state, symbols[i]), state)
        return out


# In this order, so negation wins over report and report over target. A negation after the attack counts as the last
# word of its part of the sentence only ("an idiot he is not"), a report after it only beyond a mark ("idiot", he said).
# What is reported ends with the clause ("she said nothing and ..."), unless a mark has opened it (he said: "... and ...").
TRANSDUCERS = (
    Transducer("negated", {(0, "negation"): 1, (1, "mark"): 0}),
    Transducer("negated", {(0, "negation"): 1, (1, "mark"): 0, (2, "mark"): 0}
               | {(0, s): 2 for s in ("attack", "target", "report", "clause", "other", *STATES)}, backward=True),
    Transducer("reported", {(0, "report"): 1, (1, "clause"): 0, (1, "mark"): 3}),
    Transducer("reported", {(0, "report"): 2, (2, "mark"): 1}, backward=True),
    Transducer("aimed", {(0, "target"): 1, (1, "mark"): 0}),
    Transducer("aimed", {(0, "target"): 1, (1, "mark"): 0}, backward=True),
)
SYMBOLS = (dict.fromkeys(CLAUSES, "clause") | dict.fromkeys(TARGETS, "target") | dict.fromkeys(REPORTS, "report") | dict.fromkeys(NEGATIONS, "negation")
           | dict.fromkeys(",:\"“”„«»", "mark"))


@dataclass(frozen=True)
class Grammar:
    """Stems with their class, and the weight of each kind of attack on the log-odds of being toxic.

    ``prior`` is the log-odds of any text; one without attacks has the weight ``none``.
    """

    stems: dict[str, str]
    weights: dict[str, float]
    none: float
    prior: float

    def score(self, attacks: dict[str, int]) -> float:
        found = sum(self.weights.get(kind, 0.0) * min(n, 3) ** 0.5 for kind, n in attacks.items())
        odds = self.prior + (found if attacks else self.none)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def read_sentence(symbols: list[str]) -> list[str]:
    """The kinds of the attacks among the symbols of a sentence, in order: what the transducers make of them."""
    for rewrite in TRANSDUCERS:
        symbols = rewrite(symbols)
    return ["plain" if s == "attack" else s for s in symbols if s == "attack" or s in STATES]


class Reader:
    """Finds the attacks of a text: one pass for the stems, then the transducers on the sentences that hold one."""

    def __init__(self, stems: dict[str, str]):
        self.search = ahocorasick.Automaton()
        for stem, kind in stems.items():
            self.search.add_word(stem, (len(stem), kind))
        if stems:
            self.search.make_automaton()
        self.any = bool(stems)

    def attacks(self, text: str | None) -> dict[str, int]:
        """Number of attacks of each kind, such as ``insult negated``; stems begin a word, and phrases also end one."""
        found: dict[str, int] = {}
        if not text or not self.any:
            return found
        text, last, hits = text.lower(), -1, []
        for end, (length, kind) in self.search.iter(text):
            start = end - length + 1
            if start <= last or start and (text[start - 1].isalnum() or text[start - 1] == "_"):
                continue
            if " " in text[start:end] and text[end + 1:end + 2].isalnum():
                continue
            last = end
            hits.append((start, end, kind))
        if not hits:
            return found
        ends = [m.end() for m in SENTENCE_END.finditer(text)] + [len(text)]
        for n, group in groupby(hits, lambda hit: bisect_right(ends, hit[0])):
            held = list(group)
            symbols, at = [], ends[n - 1] if n else 0
            for start, end, _ in held:
                symbols += [*self._symbols(text, at, start), "attack"]
                at = WORD_REST.match(text, end + 1).end()
            symbols += self._symbols(text, at, ends[n])
            for (_, _, kind), state in zip(held, read_sentence(symbols), strict=True):
                name = f"{kind} {state}"
                found[name] = found.get(name, 0) + 1
        return found

    @staticmethod
    def _symbols(text: str, start: int, end: int) -> list[str]:
        return [SYMBOLS.get(word.strip("'’"), "other") for word in TOKEN.findall(text, start, end)]


def _stem_counts(rows: DataFrame) -> DataFrame:
    """(stem, toxic, clean): labelled texts that hold a word with this beginning of 4 to 12 letters."""
    words = rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where(F.length("word") >= 4).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    sizes = F.sequence(F.lit(4), F.least(F.length("word"), F.lit(12)))
    return (counts.select("toxic", "clean", F.explode(F.transform(sizes, lambda n: F.substring("word", F.lit(1), n)))
                          .alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_stems(rows: DataFrame, toxic_share: float, most: int = 2000) -> list[str]:
    """Beginnings of words that toxic texts use and clean ones don't.

    A stem must occur in so many toxic texts that chance alone would give less
    than one such stem, and nearly never in clean ones. Of nested stems with
    the same texts the longest is taken. At most ``most`` stems come back.
    """
    stems = _stem_counts(rows)
    tried = max(stems.where(F.col("toxic") > 1).count(), 1)
    least = math.ceil(math.log(tried) / -math.log(min(max(toxic_share, 1e-6), 0.9)))
    pure = stems.where((F.col("toxic") >= max(least, 3)) & (F.col("clean") <= F.col("toxic") * 0.02))
    found = {r.stem: r.toxic for r in pure.orderBy(F.desc("toxic"), "stem").limit(most).collect()}
    chosen: list[str] = []
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if any(stem.startswith(c) for c in chosen):
            continue
        while longer := [s for s in found if len(s) == len(stem) + 1 and s.startswith(stem)
                         and found[s] >= 0.95 * found[stem]]:
            stem = longer[0]
        chosen.append(stem)
    return chosen


def learn_grammar(rows: DataFrame, max_rows: int = 20_000) -> Grammar:
    """A grammar from ``rows`` of text and label (1 toxic, 0 clean).

    At most about ``max_rows`` rows are used, picked by a hash of their text;
    rows without label don't count. Without labelled rows of both kinds the
    starting vocabulary keeps even weights, and none for reported and negated attacks.
    """
    stems = dict.fromkeys(INSULTS, "insult") | dict.fromkeys(THREATS, "threat")
    rows = rows.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).where(
        F.col("label").isin(0, 1))
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    size = rows.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not size.toxic or size.toxic == size.n:
        return Grammar(stems, dict.fromkeys((f"{k} {s}" for k in ("insult", "threat") for s in ("plain", "aimed")), 3.0), -1.0, -2.0)
    stems |= dict.fromkeys(learn_stems(rows, size.toxic / size.n), "insult")
    seen = {(r.kind, r.label): r.n for r in _attack_counts(rows, stems).collect()}
    toxic, clean = size.toxic, size.n - size.toxic

    def weight(kind: str) -> float:
        """Log-odds that a kind of attack adds, with half a text on each side for kinds seldom seen."""
        return math.log((seen.get((kind, 1), 0) + 0.5) / (toxic + 1)) - math.log((seen.get((kind, 0), 0) + 0.5) / (clean + 1))

    kinds = [f"{k} {s}" for k in ("insult", "threat") for s in STATES]
    return Grammar(stems, {k: max(weight(k), 0.0) for k in kinds}, weight("none"), math.log(toxic / clean))


def _attack_counts(rows: DataFrame, stems: dict[str, str]) -> DataFrame:
    """(kind, label, n): labelled texts with each kind of attack, ``none`` for those without any."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(stems)
        for batch in batches:
            pairs = [(kind, label) for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                     for kind in (reader.attacks(text) or ("none",))]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in pairs], pa.string()),
                                              pa.array([v for _, v in pairs], pa.int32())], ["kind", "label"])

    return rows.mapInArrow(read, "kind string, label int").groupBy("kind", "label").agg(F.count("*").alias("n"))


def score_toxicity(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, attacks) per row: score 0 to 1, and the number of attacks in the whole text.

    Missing and empty texts score like texts without attacks. Repeated rows are
    scored each; other columns are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(grammar.stems)
        for batch in batches:
            found = [reader.attacks(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([grammar.score(f) for f in found], pa.float64()),
                pa.array([sum(f.values()) for f in found], pa.int32())], ["id", "score", "attacks"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(read, keyed_schema(rows, "id", "score double, attacks int")).withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """Rows that no toxicity grammar learns from: every third by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def grammar_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Grammar:
    """A grammar from at most about ``max_rows`` labelled rows of ``docs`` that aren't held out."""
    return learn_grammar(labelled_rows(docs, labels.where(~held_out(F.col("doc_id"))), "toxic", max_rows), max_rows)


def toxicity_job(spark, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from labelled rows that are not held out."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, grammar_from_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "attacks")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose toxicity reaches ``threshold``; all columns stay, whatever their names.

    Missing and empty texts score like texts without attacks, repeated rows are judged each, and
    texts are read whole. Without labels the starting vocabulary decides.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    scored = score_toxicity(whole, grammar_from_labels(docs, labels), "row")
    return scored.where(F.col("score") < threshold).select("row.*")
