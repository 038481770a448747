"""Removal of repeated passages against a search through all windows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import substring_dedup
from quarry.llm.queries import texts_without_repeats


def brute_force(docs, size):
    """(id, words, removed, text left) of documents with different ids."""
    seen, result = set(), []
    for i, text in sorted((i, t) for i, t in docs if i is not None):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        result.append((i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return result


def made_up_docs():
    """Texts with passages shared at all lengths around the limit."""
    random = np.random.default_rng(5)
    words = lambda n, kinds=400: [f"w{x}" for x in random.integers(0, kinds, n)]
    common = words(60)
    texts = []
    for i in range(120):
        start, size = random.integers(0, 40), random.integers(3, 20)
        texts.append(" ".join([*words(random.integers(0, 30)), *common[start:start + size], *words(random.integers(0, 30)), *(common if i % 9 == 0 else [])]))
    texts += [texts[3], texts[3].upper(), None, "", " \t\n", "a " * 5_000, " ".join(words(20_000)), "é 日本 🙂 " * 4, " ".join(words(300, 2)), "x" * 30_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("local_words, block_bytes, numbers", [(2_000_000, 32_000_000, 8_000_000), (500, 9_000, 0)])
def test_equals_brute_force(spark, monkeypatch, local_words, block_bytes, numbers):
    monkeypatch.setattr(substring_dedup, "LOCAL_WORDS", local_words)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "BROADCAST_NUMBERS", numbers)
    docs = made_up_docs()
    table = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id bigint, text string, ID int, n_words int").repartition(5)
    for size in (8, 3):
        got = substring_dedup.drop_repeated_passages(table, size).select("doc_id", "n_words", "n_removed", "text").collect()
        assert sorted(map(tuple, got)) == brute_force(docs, size)


def test_odd_ids_and_empty_tables(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(None, passage), (1, passage), (1, passage), (2, "before " + passage), (3, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter((r.doc_id, r.n_removed, r.text) for r in substring_dedup.drop_repeated_passages(table).collect())
    assert got == Counter([(None, 0, passage), (1, 0, passage), (1, 0, passage), (2, 30, "before"), (3, 0, ""), (None, 0, "")])
    assert substring_dedup.drop_repeated_passages(table.where("false")).count() == 0


def test_query_over_the_stored_documents(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    result = texts_without_repeats(spark, sf_dir)
    assert result.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, result.collect())) == [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in brute_force(docs, 20)]
    assert result.where(F.col("n_removed") > 0).count() > 20
