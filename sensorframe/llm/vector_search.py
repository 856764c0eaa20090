"""Exact search for the vectors with the largest inner product.

The components of a vector are its terms. In each shard of vectors the largest and
smallest value of a component bound what it can add to a query's score. The components
that could not lift a vector among the query's best even together are non-essential:
the others are summed for every vector of the shard, and the non-essential ones are
only looked up for vectors that can still compete. The shards' best rows merge at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.ranking import top_rows
from sensorframe.llm.storage import stored
from sensorframe.sources.tables import read_table

QUERY_BYTES = 32 << 20
FIRST_PARTS = 32
PROBED = 8
SHARD_VALUES = 1 << 20
EXACT = 2.0**53
LARGEST = 2**63 - 1


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), missing components at the end as 0.

    The numbers are doubles, which hold them exactly, or Python integers if products could exceed that.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy() * scale)
    if (np.abs(out).max(initial=0) + 1) ** 2 * max(1, out.shape[1]) >= EXACT:
        return np.frompyfunc(int, 1, 1)(out)
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays with as many columns as the wider one, and Python integers in both if products of doubles may be inexact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    if object in (a.dtype, b.dtype) or float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width >= EXACT:
        return tuple(x if x.dtype == object else np.frompyfunc(int, 1, 1)(x) for x in (a, b))
    return a, b


def competitors(query: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray, least: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of the vectors in ``terms`` that reach the score ``least``, or of all without one.

    ``terms`` has a row for each component; ``low`` and ``high`` are the extremes of these rows.
    """
    if least is None:
        return np.arange(terms.shape[1]), query @ terms
    most = np.maximum(query * low, query * high)
    order = np.argsort(-most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # the most that components from here on can add
    essential = int(np.argmax(rest < least)) if (rest < least).any() else len(order)
    score = query[order[:essential]] @ terms[order[:essential]]
    rows = np.flatnonzero(score + rest[essential] >= least)
    score = score[rows]
    for at in range(essential, len(order), PROBED):
        probed = order[at:at + PROBED]
        score = score + query[probed] @ terms[np.ix_(probed, rows)]
        still = score + rest[min(at + PROBED, len(order))] >= least
        rows, score = rows[still], score[still]
    return rows, score


def _search(points: DataFrame, ids: np.ndarray, queries: np.ndarray, least: dict[int, int], scale: int, k: int) -> DataFrame:
    """(query, id, score): each task's ``k`` best rows of every query, but for those sure to miss its score in ``least``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(ids)
        for batch in batches:
            step = max(1, SHARD_VALUES // max(1, len(batch.column(1).flatten()) // max(1, batch.num_rows)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                asked, known = same_width(queries, whole_numbers(part.column(1), scale))
                terms, own = np.ascontiguousarray(known.T), part.column(0).to_numpy()
                low, high = terms.min(axis=1), terms.max(axis=1)
                for q, query_id in enumerate(ids):
                    found, scores = best[q]
                    enough = int(scores[-1]) if len(scores) == k else least.get(q)
                    rows, score = competitors(asked[q], terms, low, high, enough)
                    other = own[rows] != query_id
                    score = np.clip(score[other], -LARGEST, LARGEST).astype(np.int64)
                    found, scores = np.concatenate((found, own[rows][other])), np.concatenate((scores, score))
                    order = np.lexsort((found, -scores))[:k]
                    best[q] = found[order], scores[order]
        numbers = np.repeat(np.arange(len(ids)), [len(found) for found, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.concatenate([none, *x])) for x in zip(*best, strict=True))],
                                         ["query", "id", "score"])

    return points.mapInArrow(search, "query long, id long, score long")


def _search_block(points: DataFrame, asked: DataFrame, scale: int, k: int) -> DataFrame:
    """The best rows of the queries in ``asked``, which fit in memory.

    One part in FIRST_PARTS of the vectors is searched first. The k-th score found there
    is one that the query's results cannot fall below, so the other parts return little.
    """
    rows = asked.toArrow().combine_chunks()
    if not rows.num_rows:
        return points.sparkSession.createDataFrame([], "query_id long, id long, score long")
    ids = rows.column("id").to_numpy()
    queries = whole_numbers(rows.column("vector").combine_chunks(), scale)
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(FIRST_PARTS)) == 0
    order = [F.desc("score"), F.asc("id")]
    first = stored(top_rows(_search(points.where(part), ids, queries, {}, scale, k), "query", order, "id", k), "first_found")
    least = {r.query: r.score for r in first.where(F.col("rank") == k).select("query", "score").collect()}
    found = first.drop("rank").unionByName(_search(points.where(~part), ids, queries, least, scale, k))
    names = points.sparkSession.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
    return top_rows(found, "query", order, "id", k).join(F.broadcast(names), "query").select("query_id", "id", "score")


def inner_product_search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                         vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other vectors with the largest inner product with each query.

    Components are rounded down to multiples of 1 / ``scale`` first and scores are whole
    numbers, so every cluster returns the same ones. Equal scores rank by ascending id.
    ``is_query`` tells which rows of ``vectors`` are queries; all rows are searched.

    Ids are whole numbers. Rows without id, without vector or with a missing or
    non-finite component take no part. Shorter vectors count as padded with 0. A row
    never finds rows with its own id. Repeated rows are found once each and ask once; if
    an id has several vectors, the best scores of all of them count. Scores beyond 64 bits
    count as the largest or smallest such number. Queries are taken in blocks of about
    QUERY_BYTES, with one pass over the vectors for each. Other columns are not read.
    """
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asked")).where("id IS NOT NULL AND vector IS NOT NULL").where(~broken)
    asked = points.where("asked").select("id", "vector").distinct()
    size = asked.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    points = points.select("id", "vector")
    found = reduce(DataFrame.unionByName, [
        _search_block(points, asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == b), scale, k) for b in range(blocks)])
    best = top_rows(found, "query_id", [F.desc("score"), F.asc("id")], "id", k)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_vectors_job(spark, folder: str) -> DataFrame:
    """The ten closest vectors of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return inner_product_search(vectors, F.col("vec_id") % 100 == 0)
