"""Exact top-k search by inner product, with columnar branch-and-bound.

Vectors lie in blocks, dimension by dimension.  For a group of queries the scores
of a block grow a few dimensions at a time; what the remaining dimensions can
still add is at most the product of the two remaining norms.  Candidates that
cannot reach the k-th best lower bound of any query are dropped and the rest
compacted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import column

#: Dimensions added between two rounds of pruning.
DIMENSION_BLOCK = 16


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for a vector that can't be used."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("bigint")))


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of what each column (a vector) still holds after every round of dimensions."""
    squares = np.square(vectors, dtype=np.float64)
    ends = range(DIMENSION_BLOCK, len(vectors), DIMENSION_BLOCK)
    return np.sqrt(np.array([squares[end:].sum(0) for end in ends]))


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, as a column; minus infinity where a row is shorter."""
    at = values.shape[1] - k
    return np.partition(values, at, axis=1)[:, at:at + 1] if at >= 0 else np.full((len(values), 1), -np.inf)


def best_of_block(queries: np.ndarray, own: np.ndarray, block: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of the k best vectors of a block (both dimensions x vectors).

    Exact: a vector is dropped only if for every query its upper bound lies below
    k lower bounds.  Ties go to the smaller id; the query's ``own`` id is left out.
    """
    query_norms, norms = _rest_norms(queries), _rest_norms(block)
    mine = own[:, None] == ids
    scores = queries[:DIMENSION_BLOCK].T @ block[:DIMENSION_BLOCK]
    for i, start in enumerate(range(DIMENSION_BLOCK, len(queries), DIMENSION_BLOCK)):
        rest = np.outer(query_norms[i] * (1 + 1e-9), norms[i]) + 1
        keep = (scores + rest >= _kth_largest(np.where(mine, -np.inf, scores - rest), k)).any(0)
        if not keep.all():
            ids, block, norms, mine, scores = ids[keep], block[:, keep], norms[:, keep], mine[:, keep], scores[:, keep]
        end = start + DIMENSION_BLOCK
        scores = scores + queries[start:end].T @ block[start:end]
    best = (scores >= _kth_largest(np.where(mine, -np.inf, scores), k)) & ~mine
    found = []
    for row, among in zip(scores, best):
        at = np.flatnonzero(among)
        at = at[np.lexsort((ids[at], -row[at]))[:k]]
        found.append((ids[at], row[at]))
    return found


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as columns; short ones count as ending in zeros."""
    out = np.zeros((dims, len(vectors)), np.int64)
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[at, np.repeat(np.arange(len(vectors)), sizes)] = values
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", block_rows: int = 2048, query_rows: int = 128) -> DataFrame:
    """The k vectors with the highest inner product for every query vector.

    Queries are the rows where ``is_query`` holds; candidates are all rows with
    another id.  Components are scaled to integers first, so scores are exact.
    Returns query_id, rank (from 1), the id column and score; ties go to the
    smaller id, and fewer than k rows come back only where fewer candidates
    exist.  Vectors that are null or hold a null or non-finite component, and
    rows without an id, take no part.  Blocks of queries meet blocks of vectors
    by an equality join, and no task holds more than a few blocks.
    """
    usable = (vectors.select(column(id_col).cast("bigint").alias("id"), quantised(column(vector_col)).alias("v"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where("id IS NOT NULL AND v IS NOT NULL"))
    rows, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, math.ceil(rows / block_rows)), max(1, math.ceil(asking / query_rows))

    def packed(df: DataFrame, n: int, seed: int, name: str) -> DataFrame:
        # Dealt by row and not by id, so that repeated ids don't pile up.
        return (df.withColumn("block", F.floor(F.rand(seed) * n).cast("int")).groupBy("block")
                .agg(F.collect_list("id").alias(f"{name}_ids"), F.collect_list("v").alias(f"{name}_vectors")))

    asked = (packed(usable.where("asks"), groups, 1, "query").drop("block")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    # Each block gets its own copy of the queries, which is far more than their size
    # suggests: a broadcast would hold all copies at once.
    pairs = packed(usable, blocks, 2, "block").join(asked.hint("merge"), "block").drop("block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name).slice(i, 1).flatten() for name in batch.schema.names}
                dims = max(int(np.diff(row[f"{side}_vectors"].offsets.to_numpy()).max(initial=0)) for side in ("query", "block"))
                queries, block = _matrix(row["query_vectors"], dims), _matrix(row["block_vectors"], dims)
                largest = float(max(abs(queries).max(initial=0), abs(block).max(initial=0)))
                if largest ** 2 * dims < 2 ** 52:  # then doubles hold every score exactly, and are faster
                    queries, block = queries.astype(np.float64), block.astype(np.float64)
                query_ids, ids = row["query_ids"].to_numpy(), row["block_ids"].to_numpy()
                found = best_of_block(queries, query_ids, block, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInArrow(search, "query_id bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
