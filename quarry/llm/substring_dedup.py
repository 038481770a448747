"""Passages that occurred before, taken out of texts.

Each text is parsed into factors, as long as possible, that occur earlier in the
corpus; factors of enough words are duplicates.  The reference that they are
looked up in is the corpus itself, dealt into blocks by content so that each
passage meets the one block that can hold it.  A first round over sparse anchors
finds the stretches worth looking up at all, which are few.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.common import column, other_columns, small_batches, stored, text_or_empty

#: Text that one reference block indexes, in bytes.
BLOCK_BYTES = 32_000_000
#: Words that a task indexes by itself before it asks the reference blocks.
LOCAL_WORDS = 1_000_000
#: Broadcast stretches up to this many numbers (about 64 MB); join by shuffling beyond.
BROADCAST_NUMBERS = 8_000_000
#: The bits of a place that hold the position in the text; those above tell texts under one id apart.
POSITION_BITS = 40

_BYTES = np.random.default_rng(13).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the text that it is in.

    Words end at ASCII white space.
    """
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.r_[True, space].astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    # A polynomial in each word's bytes, from running sums over all texts.
    powers, inverses = (np.cumprod(np.full(len(data), base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2 ** 64)))
    total = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * powers)]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    return (total[end] - total[start]) * inverses[start], owner


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` words in a row."""
    size = max(0, len(words) - n + 1)
    result = np.full(size, n, np.uint64)
    for i in range(n):
        result = (result ^ words[i:size + i]) * np.uint64(0xBF58476D1CE4E5B9)
        result ^= result >> np.uint64(31)
    return result


def _over(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (least or greatest) of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        x, span = pick(x[:-span], x[span:]), 2 * span
    return pick(x[:len(x) - width + span], x[width - span:])


def anchors(words: np.ndarray, owner: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the least gram of every window.

    Equal windows have the same anchor at the same place, and neighbouring
    windows mostly share theirs, so anchors are few.
    """
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(words, gram)
    least = _over(hashes, window - gram + 1, np.minimum)
    least[owner[:len(least)] != owner[window - 1:]] = 0  # such windows span two texts
    around = np.zeros(window - gram, np.uint64)
    chosen = np.flatnonzero(hashes == _over(np.r_[around, least, around], window - gram + 1, np.maximum))
    return chosen, hashes[chosen]


def _compare(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by content and place; which entries come first of their content;
    and which are repeated: with ``earlier`` those that another precedes, else
    all whose content has several places."""
    order = np.lexsort((places, ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    starts, group = np.flatnonzero(first), np.cumsum(first) - 1
    repeated = (ids != ids[starts[group]]) | (places != places[starts[group]])
    if not earlier and len(starts):
        repeated = np.logical_or.reduceat(repeated, starts)[group]
    return order, first, repeated


_ENTRIES = "block int, known boolean, hashes binary, ids binary, places binary"


def _entries(block: list[int], known: list[bool], *values: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(known, pa.bool_()), *[pa.array([x.tobytes() for x in v], pa.binary()) for v in values]],
                                      names=["block", "known", "hashes", "ids", "places"])


def _indexed(docs: DataFrame, window: int, gram: int, blocks: int, stretches: bool) -> DataFrame:
    """What tasks find repeated among their own texts, and what they ask each reference block.

    Looks up the anchors of ``docs``, or with ``stretches`` all windows inside
    those.  Each task asks for a content only once, however many of its texts hold it.
    """
    def flush(parts: list[tuple]) -> pa.RecordBatch:
        hashes, ids, places = (np.concatenate(x) for x in zip(*parts))
        order, first, repeated = _compare(hashes, ids, places, stretches)
        own, asked = order[repeated], order[first]
        block = ((hashes[asked] >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        cuts = np.searchsorted(block, np.arange(1, blocks, dtype=np.uint64))
        numbers = [i for i, part in enumerate(np.split(asked, cuts)) if len(part)]
        wanted = [part for part in np.split(asked, cuts) if len(part)]
        spare = int(hashes[0] % np.uint64(blocks)) if len(hashes) else 0
        return _entries([spare, *numbers], [True] + [False] * len(numbers), [hashes[:0], *[hashes[x] for x in wanted]],
                        [ids[own], *[ids[x] for x in wanted]], [places[own], *[places[x] for x in wanted]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in small_batches(batches):
            words, owner = word_hashes([t.as_py() for t in batch.column(2)])
            begin = np.searchsorted(owner, np.arange(batch.num_rows))
            if stretches:
                at = batch.column(3)
                number = np.repeat(np.arange(batch.num_rows), at.value_lengths().to_numpy() // 2)
                low, high = at.flatten().to_numpy().reshape(-1, 2).T + begin[number]
                # Stretches may reach past the end of their text.
                high = np.minimum(high, np.r_[begin[1:], len(words)][number])
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, low, 1)
                np.add.at(change, np.maximum(high - window + 1, low), -1)
                chosen = np.flatnonzero(np.cumsum(change))
                hashes = gram_hashes(words, window)[chosen]
            else:
                chosen, hashes = anchors(words, owner, window, gram)
            text = owner[chosen]
            places = (batch.column(1).to_numpy().astype(np.uint64)[text] << np.uint64(POSITION_BITS)) | (chosen - begin[text]).astype(np.uint64)
            parts.append((hashes, batch.column(0).to_numpy()[text], places))
            held += len(hashes)
            if held >= LOCAL_WORDS:
                yield flush(parts)
                parts, held = [], 0
        if held:
            yield flush(parts)

    return docs.mapInArrow(run, _ENTRIES)


def _by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The rows of sorted batches, those with the same first value together."""
    for _, rows in itertools.groupby((list(row) for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])), lambda row: row[0]):
        yield list(rows)


def _repeated(entries: DataFrame, blocks: int, earlier: bool) -> DataFrame:
    """The repeated places, from what all tasks found and asked, packed by parts of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_first(batches):
            known, asked = ([np.concatenate([np.empty(0, kind), *[np.frombuffer(row[i], kind) for row in rows if row[1] is flag]])
                             for i, kind in ((2, np.uint64), (3, np.int64), (4, np.uint64))] for flag in (True, False))
            order, _, repeated = _compare(*asked, earlier)
            ids, places = (np.r_[known[i], asked[i][order[repeated]]] for i in (1, 2))
            part = ids % blocks
            order = np.argsort(part, kind="stable")
            split = [x for x in np.split(order, np.searchsorted(part[order], np.arange(1, blocks))) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([int(part[x[0]]) for x in split], pa.int32()),
                                              *[pa.array([v[x].tobytes() for x in split], pa.binary()) for v in (ids, places)]], names=["part", "ids", "places"])

    return entries.repartitionById(blocks, "block").sortWithinPartitions("block").mapInArrow(run, "part int, ids binary, places binary")


def _stretches(repeated: DataFrame, blocks: int, before: int, after: int) -> DataFrame:
    """Each text's repeated positions, widened and merged: first word, end, first word, end..."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_first(batches):
            ids, places = (np.concatenate([np.frombuffer(row[i], kind) for row in rows]) for i, kind in ((1, np.int64), (2, np.uint64)))
            order = np.lexsort((places, ids))
            ids, tags, at = ids[order], places[order] >> np.uint64(POSITION_BITS), (places[order] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
            # Where a text begins, and where a stretch does.
            text = np.r_[True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])]
            start = np.flatnonzero(text | np.r_[True, np.diff(at) > before + after])
            numbers = np.stack([np.maximum(at[start] - before, 0), at[np.r_[start[1:], len(at)] - 1] + after], 1).ravel()
            text = np.flatnonzero(text)
            lists = pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(start, np.r_[text, len(at)]), pa.int32()), pa.array(numbers, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(tags[text].astype(np.int64)), lists], names=["id", "tag", "stretches"])

    dealt = repeated.repartitionById(blocks, "part").sortWithinPartitions("part")
    return stored(dealt.mapInArrow(run, "id bigint, tag bigint, stretches array<int>"), "stretches")


def _joined(docs: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    numbers = stretches.agg(F.coalesce(F.sum(F.size("stretches") + 4), F.lit(0))).first()[0]
    return docs.join(F.broadcast(stretches) if numbers <= BROADCAST_NUMBERS else stretches.hint("shuffle_hash"), ["id", "tag"], how)


def drop_repeated_passages(docs: DataFrame, words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of ``words`` or more words that occur earlier.

    Earlier means under a smaller id, or further up in the same text.  Passages
    are judged on the texts as given, so of all places of a passage the first
    stays.  The words left are joined by single spaces; ``n_words`` and
    ``n_removed`` count the words given and taken out.  Words end at ASCII white
    space and are compared as they are.

    Null texts count as empty.  Rows without an id are neither changed nor looked
    up.  Rows that repeat an id and its text are one document; other texts under
    the same id are ordered by a hash.  Input columns with the names of results
    are replaced.
    """
    gram = max(1, 2 * words // 5)
    text = text_or_empty(text_col)
    tag = F.shiftrightunsigned(F.xxhash64(text), POSITION_BITS)
    texts = docs.select(column(id_col).cast("bigint").alias("id"), tag.alias("tag"), text.cast("binary").alias("text")).where("id IS NOT NULL")
    blocks = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    # A window around an anchor begins up to ``words - gram`` words before it.
    shared = _stretches(_repeated(_indexed(texts, words, gram, blocks, False), blocks, False), blocks, words - gram, words)
    looked_up = _joined(texts, shared, "inner").select("id", "tag", "text", "stretches")
    factors = _stretches(_repeated(_indexed(looked_up, words, gram, blocks, True), blocks, True), blocks, 0, words)

    kept = other_columns(docs, text_col, "n_words", "n_removed")
    rows = docs.select(F.struct(*[column(name) for name in kept]).alias("row"), column(id_col).cast("bigint").alias("id"), tag.alias("tag"), text.alias("text"))
    rows = _joined(rows, factors, "left").select("row.*", F.col("text").alias("_text"), F.col("stretches").alias("_factors"))
    results = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField(text_col, StringType())]
    schema = StructType([*rows.schema.fields[:-2], *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            given, left, remaining = [], [], []
            for text, factors in zip(*batch.columns[-2:]):
                own = text.as_py().encode().split()
                given.append(len(own))
                ends = factors.as_py() or []
                for start, end in reversed([*zip(ends[::2], ends[1::2])]):
                    del own[start:end]
                left.append(given[-1] - len(own))
                remaining.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(given, pa.int64()), pa.array(left, pa.int64()),
                                              pa.array(remaining, pa.binary()).cast(pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)
