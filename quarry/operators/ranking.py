"""Ordering, top-k and ranking without funnelling data through one task.

- ``top_k``: ``orderBy(...).limit(k)``, planned as a bounded per-partition
  top-k followed by a merge of at most ``k`` rows per partition.
- ``rank_all``: 1-based positions over a whole DataFrame.  A window without
  ``partitionBy`` would move every row to a single task; instead the rows are
  range-sorted in parallel, stored, and numbered from per-partition counts.
- ``top_k_per_group``: top-k inside each group, exact, with hot groups split
  over salt buckets so no single task ranks a whole large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.sinks import materialize


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (fewer when fewer exist)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``top_k`` with a 1-based ``rank`` column in that order.

    The window runs over the at most ``k`` rows left after the limit.
    """
    top = top_k(df, k, order)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_all(df: DataFrame, order: list[Column], work_dir: str,
             rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` (no gaps, no repeats).

    ``order`` must be a total order for the ranks to be reproducible.
    """
    part = "_part"
    pos = "_pos"
    sorted_rows = (df.orderBy(*order)
                   .withColumn(part, F.spark_partition_id())
                   .withColumn(pos, F.monotonically_increasing_id()))
    # Store once so counting and numbering see exactly the same partitions.
    stored = materialize(sorted_rows, f"{work_dir}/sorted")
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position inside the partition in the lower 33 bits.
    local = F.col(pos) - F.shiftleft(F.col(part).cast("bigint"), 33)
    sizes = stored.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data: tiny, so the window and the
    # broadcast below handle a few thousand rows at most.
    offsets = sizes.select(
        part,
        (F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = (stored.join(F.broadcast(offsets), part)
              .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
                          .cast("bigint"))
              .drop(part, pos, "_offset"))
    return ranked


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank", salt_col: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with a 1-based rank.

    With ``salt_col`` the rows of a group are first spread over ``buckets``
    buckets by a hash of that column; each bucket keeps its own top ``k``,
    and the final ranking sees at most ``k * buckets`` rows per group.  This
    is exact because every row lives in exactly one bucket.
    """
    candidates = df
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
        inner = Window.partitionBy(*group, salt).orderBy(*order)
        candidates = (df.withColumn("_salt", salt)
                      .withColumn("_r", F.row_number().over(inner))
                      .where(F.col("_r") <= k)
                      .drop("_salt", "_r"))
    outer = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(outer).cast("bigint"))
            .where(F.col(rank_col) <= k))
