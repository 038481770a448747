"""The corpus pipeline, stage by stage, over the stored documents and an empty table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import near_dedup
from quarry.llm.bpe import decode_documents
from quarry.llm.common import stored


@pytest.fixture(scope="module")
def results(spark, sf_dir):
    # Extra columns with names that the stages use themselves.
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumns({"domain": F.lit("own"), "epoch": F.lit(-1), "score": F.col("doc_id")})
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], sf_dir), name.replace(" ", "-")))
    return tables


def test_stages_keep_whole_documents(results):
    first = {r.doc_id: r for r in results[0].collect()}
    for table in results[1:-1]:
        assert table.columns == results[0].columns
        assert all(first[r.doc_id] == r for r in table.collect())


def test_each_stage_does_its_work(spark, sf_dir, results):
    docs, good, distinct, apart, mixed, encoded = results
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    ids = lambda table: Counter(r.doc_id for r in table.select("doc_id").collect())
    kept = [quality[i] for i in ids(good) if i in quality]
    assert sum(kept) >= 0.95 * len(kept) and sum(kept) >= 0.95 * sum(quality[i] for i in ids(docs) if i in quality)
    folded = lambda table: Counter((r.text or "").encode().lower() for r in table.select("text").collect())
    assert folded(distinct) == Counter(set(folded(good)))
    assert near_dedup.near_duplicates(distinct).where("kept").count() == apart.count() < distinct.count()
    assert set(ids(mixed)) == set(ids(apart)) and max(ids(mixed).values()) <= 4
    texts = lambda table: Counter((r.doc_id, r.text or "") for r in table.collect())
    assert texts(decode_documents(encoded)) == texts(mixed)


def test_empty_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_dir)
        assert docs.count() == 0
