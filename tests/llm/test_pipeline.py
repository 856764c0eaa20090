"""Every stage of the corpus pipeline on small invented documents, odd ones and clashing column names included."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

CLASHES = "kept boolean, n_words int, perplexity double, threshold double, score double, id string, label int, row int, size long"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHES}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0-199 are clean and labelled good; the others are missing, empty, copies, near copies, long and toxic ones."""
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(200)]
    near = " ".join([*texts[5].split()[:79], "changed"])
    odd = [None, "", texts[3], texts[3], near, " ".join(rng.choice(words, 30_000)), "you are an idiot and a moron, you idiot"]
    rows = [(i, t, None if i == 7 else "en", None if i % 2 else "s", False, 1, None, 0.5, 0.1, "x", 0, 3, 9) for i, t in enumerate(texts + odd)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(i, 1, 0) for i in range(200)] + [(206, 0, 1), (999, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    gone = {"toxicity": {206}, "quality": set(), "exact_dedup": {3, 202, 200}, "near_dedup": {204}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes
        before, after = ({r.doc_id: r for r in df.collect()} for df in (docs, out))
        assert before.keys() - after.keys() == gone[name] and all(before[i] == r for i, r in after.items()), name
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(after)


def test_stages_take_empty_tables_and_repeated_rows(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    twice = docs.where("doc_id in (8, 9)")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept = {r.doc_id for r in stage(spark, twice.unionByName(twice), folder).collect()}
        assert kept == {8, 9}, name
