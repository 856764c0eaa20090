"""Token counts of whole texts without building their token ids.

A tokenizer that drops white space splits a text at it, so the count of a text
is the sum over its pre-tokens. Each block of documents is reduced to distinct
pre-tokens and their frequencies per document; the tokenizer sees a distinct
pre-token once, and its piece count joins back by value.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.storage import keyed_schema
from sensorframe.llm.words import text_slices
from sensorframe.sources.tables import read_table

# str.split() also breaks at these four separators, which tokenizers treat as ordinary characters.
SEPARATORS = re.compile("[\x1c-\x1f]")
KNOWN_WORDS = 400_000


class PieceCounter:
    """Counts tokens of texts; remembers the piece counts of up to KNOWN_WORDS pre-tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str | None]) -> list[int]:
        out = []
        for lo, hi in text_slices(texts):
            block = [t or "" for t in texts[lo:hi]]
            whole = {i for i, t in enumerate(block) if SEPARATORS.search(t)}
            freqs = [Counter() if i in whole else Counter(t.split()) for i, t in enumerate(block)]
            if len(self.pieces) > KNOWN_WORDS:
                self.pieces.clear()
            new = list(set().union(*freqs) - self.pieces.keys())
            self.pieces.update(zip(new, self._lengths(new), strict=True))
            get = self.pieces.__getitem__
            sums = [sum(map(int.__mul__, map(get, f), f.values())) for f in freqs]
            for i in whole:
                sums[i] = self._lengths([block[i]])[0]
            out += sums
        return out


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    Counts equal those of the ``tokenizers`` library on the whole text, without
    added begin or end tokens, truncation or padding; special strings inside a
    text count as the library counts them. The tokenizer must drop white space.
    A missing or empty text has 0 tokens. Repeated rows are counted each; other
    columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(definition)
        for batch in batches:
            n = pa.array(counter.count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(count, keyed_schema(rows, "id", "n_bytes long, n_tokens long"))
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def token_counts_job(spark, folder: str) -> DataFrame:
    """Tokens of every document under the lower-casing word BPE vocabulary, against a 2,048-token window."""
    return token_counts(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
