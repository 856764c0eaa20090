"""Lexical and vector search on small invented rows against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from sensorframe.llm import lexical_search, vector_search

TERMS = re.compile("[a-z0-9\x80-\U0010ffff]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_by_brute_force(docs, items, k):
    terms = [(i, Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n, total = len(terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in terms:
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERMS.findall((text or "").translate(LOWER)) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_words", [12, 150])
def test_lexical_search_by_brute_force(spark, item_words):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(200)] + ["Éa", "éa", "THE", "the", "x_y", "日本"])
    odds = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " ".join(rng.choice(words, n, p=odds / odds.sum()))

    # Invented texts: missing, empty and without terms; copies, whose scores tie; one long text; one without id.
    docs = [(i, text(rng.integers(1, 60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! ."), (303, text(20_000)), (None, text(30)), *[(400 + i, docs[7][1]) for i in range(20)]]
    items = [(i, text(item_words)) for i in range(8)] + [(8, docs[7][1]), (9, None), (10, ""), (11, "unheard of"), (0, None)]
    left = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int").repartition(5)
    right = spark.createDataFrame([(*i, "x") for i in [*items, items[1]]], "item_id long, text string, doc_id string")
    got = sorted(map(tuple, lexical_search.lexical_search(left, right, k=4).collect()))
    assert got == ranked_by_brute_force(docs, items, 4)


def test_terms_of_texts_read_in_pieces(monkeypatch):
    text = "One two-TWO ÉÉ " * 40 + "x" * 99
    whole = lexical_search.term_counts(text)
    monkeypatch.setattr(lexical_search, "PIECE_CHARS", 7)
    assert lexical_search.term_counts(text) == whole == {"one": 40, "two": 80, "ÉÉ": 40, "x" * 99: 1}


def test_competitors_are_found_whatever_the_bound():
    rng = np.random.default_rng(1)
    terms, query = rng.integers(-9, 10, (20, 500)).astype(float), rng.integers(-9, 10, 20).astype(float)
    scores = query @ terms
    for least in (None, -10**6, 0, int(np.sort(scores)[-3]), 10**6):
        found, score = vector_search.competitors(query, terms, terms.min(axis=1), terms.max(axis=1), least)
        assert found.tolist() == np.flatnonzero(scores >= (-np.inf if least is None else least)).tolist()
        assert (score == scores[found]).all()


def test_lexical_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert lexical_search.lexical_search(docs.limit(0), items).count() == 0
    assert lexical_search.lexical_search(docs, items.limit(0)).count() == 0


def nearest_by_brute_force(vectors, k, scale):
    known = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, q in {(i, tuple(v)) for i, v in known if i % 10 == 0}:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in known if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_vector_search_by_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 1500)
    rng = np.random.default_rng(6)
    points = [(i, (rng.normal(size=12) * size).tolist()) for i in range(500)]
    # Invented odd rows: copies of one vector, a short and an empty one, missing and non-finite components, a repeated row.
    points += [(500 + i, points[20][1]) for i in range(30)] + [(600, [1.0, -2.0]), (610, []), (620, None), (630, [1.0, None]),
               (640, [math.inf]), (650, [math.nan]), (None, [1.0])] + [points[3]]
    frame = spark.createDataFrame([(*p, 1) for p in points], "vec_id long, embedding array<double>, score int").repartition(6)
    got = vector_search.inner_product_search(frame, frame["vec_id"] % 10 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == nearest_by_brute_force(points, 5, 1024)


def test_vector_search_of_empty_tables_and_single_rows(spark):
    frame = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    assert vector_search.inner_product_search(frame, frame["vec_id"] == 0).count() == 0
    assert vector_search.inner_product_search(frame.limit(0), frame["vec_id"] == 0).count() == 0
