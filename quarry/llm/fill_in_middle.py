"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves
to the end.  Each batch of texts goes through Arrow's compute functions as a
whole: cut into units, numbered, filtered by part, and joined again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.common import column, other_columns, small_batches, text_or_empty

#: A run of letters or one other character, in the bytes of UTF-8.
UNIT = r"[A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
#: A byte that no UTF-8 text holds.
MARK = b"\xff"
#: What starts the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

RESULTS = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
           StructField("middle_chars", LongType()), StructField("output", StringType())]


def _remainder(x: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(x, pc.multiply(pc.divide(x, divisor), divisor))


def rearrange(texts: pa.Array, draws: list[pa.Array], percent: int = 90, suffix_first_percent: int = 20,
              markers: tuple[str, str, str] = MARKERS) -> list[pa.Array]:
    """The columns of ``RESULTS`` for UTF-8 ``texts`` and four random numbers each."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, MARK + rb"\0"), MARK)
    # An empty piece precedes the first unit, so units are numbered from 1.
    n = pc.subtract(pc.cast(pc.list_value_length(units), pa.int64()), 1)
    cuts = [_remainder(draw, pc.add(n, 1)) for draw in draws[:2]]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    pieces, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinals = pc.subtract(pa.array(np.arange(len(pieces))), pc.take(pc.cast(units.offsets, pa.int64()), parents))

    def part(after: pa.Array | None, last: pa.Array) -> pa.Array:
        """The joined units numbered above ``after`` (None: from the start) up to ``last``."""
        inside, sizes = pc.less_equal(ordinals, pc.take(last, parents)), pc.add(last, 1)
        if after is not None:
            inside, sizes = pc.and_(inside, pc.greater(ordinals, pc.take(after, parents))), pc.subtract(last, after)
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])
        return pc.binary_join(pa.ListArray.from_arrays(pc.cast(offsets, pa.int32()), pc.filter(pieces, inside)), b"")

    prefix, middle, suffix = part(None, first), part(first, second), part(second, n)
    plain = pc.or_(pc.equal(n, 0), pc.greater_equal(_remainder(draws[2], 100), percent))
    for marker in markers:
        plain = pc.or_(plain, pc.match_substring(texts, marker.encode()))
    suffix_first = pc.less(_remainder(draws[3], 100), suffix_first_percent)
    p, s, m = (pa.scalar(marker.encode()) for marker in markers)
    joined = lambda *parts: pc.binary_join_element_wise(*parts, b"")
    output = pc.if_else(plain, texts, pc.if_else(suffix_first, joined(s, suffix, p, prefix, m, middle), joined(p, prefix, s, suffix, m, middle)))
    chars = lambda x: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(pc.cast(x, pa.string())), pa.int64()))
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    return [n, form, chars(prefix), chars(middle), pc.cast(output, pa.string())]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90,
                   suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with ``output``, its rearranged text, in place of its text.

    Cuts fall between units: runs of ASCII letters and single other characters.
    ``percent`` of the texts are rearranged, as ``psm`` (prefix, suffix, middle)
    or, for ``suffix_first_percent`` of those, ``spm`` (suffix, prefix, middle);
    the others stay ``plain``, as do empty texts and those that hold a marker.
    All choices follow from ``seed`` and the id alone.  Also returned: ``n_units``,
    ``form`` and the characters of prefix and middle (null if plain).  A null text
    counts as empty, a null id as an empty one; rows that repeat an id are cut by
    the same random numbers.  Input columns with the names of results are replaced.
    """
    kept = other_columns(docs, text_col, *[f.name for f in RESULTS])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"_draw{i}") for i in range(4)]
    source = docs.select(*[column(name) for name in kept], *draws, text_or_empty(text_col).cast("binary").alias("_text"))
    schema = StructType([*source.schema.fields[:len(kept)], *RESULTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            results = rearrange(part.column(len(kept) + 4), part.columns[len(kept):len(kept) + 4], percent, suffix_first_percent, markers)
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *results], names=schema.names)

    return source.mapInArrow(run, schema)


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
