"""The documents that best match each query by their words.

Queries are answered term at a time over blocks of documents, rarest term first.
Once the terms left cannot lift a new document among the best, only documents
met so far are followed further, so frequent words cost little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import column, small_batches, stored, text_or_empty
from quarry.operators.ranking import top_k_per_group

#: Bytes that belong to no term: ASCII other than letters and digits.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_SPACED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

#: Queries searched for in one pass over the postings, and the bytes of their texts, at most on average.
PASS_QUERIES, PASS_BYTES = 4_096, 4_000_000


def terms(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z lower-cased."""
    return text.encode().lower().translate(_SPACED).split(b" ")


def _postings(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Of each document with any term: its number of terms, and which of the
    ``known`` ones it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in small_batches(batches):
            ids, sizes, held, times = [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = Counter(terms(text.as_py()))
                found.pop(b"", None)
                if found:
                    own = {numbers[t]: n for t, n in found.items() if t in numbers}
                    ids.append(doc_id.as_py())
                    sizes.append(found.total())
                    held.append(list(own))
                    times.append(list(own.values()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], names=["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, times array<bigint>")


class BlockIndex:
    """Postings of one block of documents, each with its share of a score."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, docs: np.ndarray, times: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = ids
        length = 10 + 90 * sizes * n_docs // n_terms
        order = np.argsort(terms, kind="stable")
        self.docs = docs[order]
        self.scores = weights[terms[order]] * (1_000_000_000 * times[order] // (1000 * times[order] + 8 * length[self.docs]))
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.scores, self.starts[filled])

    def best(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the block's ``k`` best documents; those below ``least`` may be missing.

        ``query`` lists term numbers, rarest first.
        """
        total, met = np.zeros(len(self.ids), np.int64), None
        left = self.most[query].sum()
        for term in query.tolist():
            first, last = self.starts[term], self.starts[term + 1]
            left -= self.most[term]
            if first == last:
                continue
            docs, scores = self.docs[first:last], self.scores[first:last]
            if met is not None:
                known = met[docs]
                total[docs[known]] += scores[known]
                continue
            total[docs] += scores
            bar = max(least, int(np.partition(total, -k)[-k]) if len(total) >= k else 0)
            if left < bar:  # a document not met yet stays below the kth best
                met = total > 0
        at = np.flatnonzero(total >= max(least, 1))
        if len(at) > k:
            at = at[np.lexsort((self.ids[at], -total[at]))[:k]]
        return total[at], self.ids[at]


def _search(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every query: (query, id, score)."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        scores, ids = ([np.empty(0, np.int64) for _ in wanted] for _ in range(2))
        for batch in small_batches(batches, 8_192):
            held = batch.column(2)
            index = BlockIndex(batch.column(0).to_numpy(), batch.column(1).to_numpy(), held.flatten().to_numpy(),
                               np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy()), batch.column(3).flatten().to_numpy(),
                               weight, n_docs, n_terms)
            for q, query in enumerate(wanted):
                # What the task has found so far sets the bar for later blocks.
                more, new = index.best(query, k, int(scores[q][-1]) if len(scores[q]) == k else 1)
                if len(more):
                    more, new = np.r_[scores[q], more], np.r_[ids[q], new]
                    order = np.lexsort((new, -more))[:k]
                    scores[q], ids[q] = more[order], new[order]
        found = np.repeat(np.arange(len(wanted)), [len(x) for x in ids])
        joined = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *parts]))
        yield pa.RecordBatch.from_arrays([pa.array(found), joined(ids), joined(scores)], names=["query", "id", "score"])

    return postings.mapInArrow(run, "query bigint, id bigint, score bigint")


def _answers(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """``k`` best documents for each (id, text) of ``rows``, in one pass over the postings."""
    wanted: dict[int, set[bytes]] = {}
    for row in rows:
        wanted.setdefault(row.id, set()).update(set(terms(row.text)) - {b""})
    known = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    postings = stored(_postings(docs, known), "postings")
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    items = list(wanted)
    queries = [np.array(sorted((known[t] for t in wanted[i]), key=lambda t: (holders[t], t)), np.int64) for i in items]
    found = _search(postings, queries, weights, n_docs, n_terms, k)
    best = top_k_per_group(found, ["query"], k, [F.desc("score"), F.asc("id")])
    names = docs.sparkSession.createDataFrame([(q, i) for q, i in enumerate(items)], "query bigint, item bigint")
    # One row for each query of a pass.
    return best.join(F.broadcast(names), "query").select("item", F.col("rank").cast("int"), "id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    A score sums over the query's distinct terms: rare terms weigh more, repeats
    in a document add ever less, and long documents need more of them.  All is
    integer arithmetic, so scores don't depend on how the documents are split.
    Returns the query id column, ``rank`` (from 1), the document id column and
    ``score``; equal scores rank by ascending id.  The two id columns need
    different names.

    Null texts have no terms.  Rows without an id are left out; documents that
    repeat an id are ranked each on its own, queries that repeat one are a single
    query with the terms of all.  Queries are taken in passes of a few thousand.
    """
    documents = docs.select(column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")).where("id IS NOT NULL")
    asked = queries.select(column(query_id_col).cast("bigint").alias("id"), text_or_empty(query_text_col).alias("text")).where("id IS NOT NULL")
    n, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(n / PASS_QUERIES), math.ceil(size / PASS_BYTES))
    parts = [_answers(documents, asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).collect(), k) for i in range(passes)]
    return reduce(DataFrame.unionByName, parts).select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
