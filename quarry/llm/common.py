"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.sinks import materialize


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, *own: str) -> list[str]:
    """Columns of ``df`` that don't clash with ``own`` (in either case).

    An operator adds its result columns under fixed names; input columns of
    the same name give way to them.
    """
    taken = {name.lower() for name in own}
    return [name for name in df.columns if name.lower() not in taken]


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, safe from clashes with working columns."""
    return F.struct(*[column(name) for name in df.columns])


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with only the letters A to Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back."""
    return materialize(df, work_path(df.sparkSession, name))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Small pieces of each batch, so that what is made of long texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
