"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import lexical_search
from quarry.llm.queries import best_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [m.translate({i: i + 32 for i in range(65, 91)}) for m in TERM.findall(text or "")]


def brute_force(docs, queries, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    wanted = {}
    for i, t in queries:
        if i is not None:
            wanted.setdefault(i, set()).update(terms(t))
    result = set()
    for item, words in wanted.items():
        scored = []
        for i, c in counted:
            m = 100 - 90 + (90 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in words if t in c)
            if score > 0:
                scored.append((-score, i))
        result |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return result


# Made-up texts: nulls, no terms, letters beyond ASCII, ties, repeated and missing ids.
DOCS = [(1, "Red fox, red FOX"), (2, "red fox red fox"), (3, None), (4, " ,.- \x00"), (5, "É é日本 fox"), (6, "É"), (7, "x" * 30_000), (7, "red"),
        (None, "red"), (8, "fox " * 5_000), (9, "under_score red_fox")]
QUERIES = [(1, "RED fox red"), (2, None), (3, "é É"), (4, "nothing here"), (5, "x" * 30_000), (None, "red"), (1, "score"), (6, "日本 under")]


@pytest.mark.parametrize("passes", [1, 3])
def test_odd_rows_equal_brute_force(spark, monkeypatch, passes):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", 7 // passes + 1)
    docs = spark.createDataFrame([(*r, 1) for r in DOCS], "doc_id bigint, text string, Score int")
    queries = spark.createDataFrame([(*r, 1) for r in QUERIES], "item_id bigint, text string, rank int")
    assert {tuple(r) for r in lexical_search.search(docs, queries, k=3).collect()} == brute_force(DOCS, QUERIES, 3)
    assert lexical_search.search(docs.where("false"), queries).count() == lexical_search.search(docs, queries.where("false")).count() == 0


def test_many_blocks_equal_brute_force():
    # Words drawn by Zipf's law, so that frequent terms come after the bar is set.
    random = np.random.default_rng(4)
    texts = [random.zipf(1.3, 40) % 500 for _ in range(3_000)]
    n_docs, n_terms = len(texts), 40 * len(texts)
    holders = Counter(t for x in texts for t in set(x.tolist()))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in range(500)])
    for at in range(0, n_docs, 1_000):
        counts = [Counter(x.tolist()) for x in texts[at:at + 1_000]]
        rows = [(d, t, n) for d, c in enumerate(counts) for t, n in c.items()]
        docs, held, times = np.array(rows).T
        index = lexical_search.BlockIndex(np.arange(1_000) + at, np.full(1_000, 40), held, docs, times, weights, n_docs, n_terms)
        for query in (random.choice(500, 20, replace=False) for _ in range(20)):
            query = np.array(sorted(query.tolist(), key=lambda t: (holders[t], t)))
            total = np.zeros(1_000, np.int64)
            for d, t, n in rows:
                if t in query:
                    total[d] += weights[t] * (1_000_000_000 * n // (1000 * n + 8 * 100))
            want = sorted((-s, i + at) for i, s in enumerate(total.tolist()) if s > 0)[:5]
            scores, ids = index.best(query, 5, 1)
            assert sorted(zip((-scores).tolist(), ids.tolist())) == want


def test_query_over_the_stored_tables(spark, sf_dir):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select(key, "text").collect()]
    result = best_matches(spark, sf_dir)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in result.collect()} == brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
