"""Writers: work tables, CSV exports, word lookup layout and previews."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("quarry")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet work table and read it back.

    Cuts the lineage: later actions (an export and a count, say) read the
    stored rows instead of recomputing the plan, and a lost executor costs
    only a re-read of files in the shared folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Multi-part CSV with a header in every part, written in parallel."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_csv_single(df: DataFrame, path: str, *order: Column | str,
                     columns: list[str] | None = None) -> None:
    """One CSV part file with a header, sorted by ``order``; all ``columns`` by default.

    One task sorts and writes all rows, as a single file requires; the sort
    spills to disk where memory runs short.  Meant for report-sized results.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order)
    ordered.select(columns or df.columns).write.mode("overwrite").option("header", True).csv(path)


def write_word_lookup(counts: DataFrame, path: str, key: str = "word",
                      partitions: int | None = None) -> None:
    """Store counts range-partitioned and sorted by key.

    Each output file covers a narrow key range and each row group is sorted,
    so the min/max statistics let a filter on the key skip almost all files
    and row groups.
    """
    n = partitions or counts.sparkSession.sparkContext.defaultParallelism
    (counts.repartitionByRange(n, key).sortWithinPartitions(key)
     .write.mode("overwrite").parquet(path))


def preview(df: DataFrame, n: int = 20) -> None:
    """Print at most ``n`` rows, untruncated (only those rows reach the driver)."""
    df.show(n, truncate=False)


def report_count(df: DataFrame, what: str) -> int:
    """Count rows and log the figure."""
    n = df.count()
    log.info("%s: %d", what, n)
    return n
