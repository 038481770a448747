"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets become one class first.  The signatures of
the classes are then sorted in several orders, where neighbours with a long
common prefix are candidates.  Those that look alike form families, and within
a family every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import column, stored, text_or_empty
from quarry.llm.components import connected_components

HASHES = 64
#: Orders of the signature: each starts four hashes further on.
TREES = 16
#: Hashes of a signature that an order sorts by, two bytes each.
LONGEST_PREFIX = 8
SKETCH = [f"s{i}" for i in range(HASHES // 8)]
#: Documents that each one is compared with in each order, at most.
FOLLOWERS = 8
#: Broadcast a list of ids up to this long (about 25 MB); join by shuffling beyond.
BROADCAST_ROWS = 1_000_000

_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = (_RANDOM.integers(0, 2 ** 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_MASKS = _RANDOM.integers(0, 2 ** 32, HASHES, np.uint32)[:, None]
_BASE = 0x9E3779B97F4A7C15


class Shingler:
    """Sets of hashed word shingles, computed from whole texts."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * len(self.powers), 1 << 14)
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 2 ** 64), np.uint64)])

    def __call__(self, text: str) -> np.ndarray:
        """Sorted distinct 64-bit hashes; empty without words.

        Words end at ASCII white space and A to Z are lower-cased.  A text with
        fewer words than a shingle counts as one shingle.
        """
        data = np.frombuffer(text.encode().lower(), np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.flatnonzero(np.diff(np.r_[True, space, True].astype(np.int8)))
        start, end = edge[::2], edge[1::2]
        if not len(start):
            return np.empty(0, np.uint64)
        self._grow(len(data))
        # A polynomial in each word's bytes, from running sums over the text.
        total = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * self.powers[:len(data)])]
        word = (total[end] - total[start]) * self.inverses[start]
        n = min(self.words, len(word))
        shingle = np.full(len(word) - n + 1, n, np.uint64)
        for i in range(n):
            shingle = (shingle ^ word[i:len(word) - n + 1 + i]) * np.uint64(0xBF58476D1CE4E5B9)
            shingle ^= shingle >> np.uint64(31)
        return np.unique(shingle)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((low[at:at + 4096] ^ _MASKS) * _FACTORS).min(1) for at in range(0, len(low), 4096)]
    return reduce(np.minimum, parts)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity, sort labels and sketch of every document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sizes, keys, labels, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingler(text.as_py())
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                lowest = signature(shingles) if len(shingles) else np.zeros(HASHES, np.uint32)
                labels.append((lowest >> np.uint32(8)).astype(">u2").tobytes())
                sketches.append(((lowest * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8))
            lanes = np.array(sketches, np.uint8).reshape(len(sizes), HASHES).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(labels, pa.binary()),
                 *[pa.array(lanes[:, i]) for i in range(lanes.shape[1])]], names=["id", "n", "key", "labels", *SKETCH])

    return docs.mapInArrow(run, "id bigint, n bigint, key binary, labels binary, " + ", ".join(f"{s} bigint" for s in SKETCH))


def _kin(forest: DataFrame, depth: int, least: int) -> DataFrame:
    """Pairs of documents near each other in an order that look alike.

    Each document meets those that follow it while they share ``depth`` hashes,
    nearest first, and is paired with the first that looks alike.  Neighbours
    have the longest prefixes in common, so the depth adapts to the region: it
    grows by itself where many documents crowd.
    """
    ordered = forest.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, prefix, sketch = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty((0, len(SKETCH)), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            start = np.array([int.from_bytes(x.as_py()[:2 * depth]) for x in batch.column(2)], np.uint64)
            # Documents that still wait for more followers come along.
            old = len(ids)
            ids = np.r_[ids, batch.column(1).to_numpy()]
            prefix = np.r_[prefix, start * np.uint64(TREES) + batch.column(0).to_numpy().astype(np.uint64)]
            sketch = np.r_[sketch, np.stack([batch.column(3 + i).to_numpy() for i in range(len(SKETCH))], 1)]
            paired, pairs = np.zeros(len(ids), bool), []
            for step in range(1, min(FOLLOWERS, len(ids) - 1) + 1):
                at = np.flatnonzero((prefix[step:] == prefix[:-step]) & ~paired[:-step])
                at = at[at + step >= old]
                at = at[(sketch[at].view(np.uint8) == sketch[at + step].view(np.uint8)).sum(1) >= least]
                paired[at] = True
                pairs.append(np.stack([ids[at], ids[at + step]]))
            found = np.concatenate([np.empty((2, 0), np.int64), *pairs], 1)
            yield pa.RecordBatch.from_arrays([pa.array(found.min(0)), pa.array(found.max(0))], names=["a", "b"])
            ids, prefix, sketch = ids[-FOLLOWERS:], prefix[-FOLLOWERS:], sketch[-FOLLOWERS:]

    return ordered.select("tree", "id", "label", *SKETCH).mapInArrow(run, "a bigint, b bigint").distinct()


class _Links:
    """Confirmed links of a few documents, as many as it takes to connect them."""

    def __init__(self, ids: np.ndarray):
        self.leader = {x: x for x in ids.tolist()}
        self.pairs: list[tuple[int, int]] = []

    def top(self, x: int) -> int:
        while self.leader[x] != x:
            self.leader[x] = x = self.leader[self.leader[x]]
        return x

    def add(self, x: int, y: int) -> None:
        a, b = self.top(x), self.top(y)
        if a != b:
            self.leader[max(a, b)] = min(a, b)
            self.pairs.append((x, y))


def confirmed_links(left: list[np.ndarray], left_ids: np.ndarray, right: list[np.ndarray], right_ids: np.ndarray,
                    percent: int) -> list[tuple[int, int]]:
    """Links between two lists of full shingle sets, without redundant ones.

    Counts each set's common elements with all sets of the other list at once,
    through an index from elements to the sets that hold them.
    """
    links = _Links(np.r_[left_ids, right_ids])
    sizes = np.array([len(x) for x in right])
    values, owners = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    for x, own in zip(left, left_ids.tolist()):
        first, last = np.searchsorted(values, x, "left"), np.searchsorted(values, x, "right")
        n = last - first
        held = owners[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        both = np.bincount(held, minlength=len(right))
        for j in np.flatnonzero(100 * both >= percent * (len(x) + sizes - both)).tolist():
            links.add(own, int(right_ids[j]))
    return links.pairs


def _links_within(families: DataFrame, texts: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """Confirmed links inside each family, found block against block.

    ``families`` holds (id, family, n).  A family's documents are dealt into
    blocks of about ``block_shingles``; every two blocks meet in one row, so a
    large family spreads over many tasks and its pairs are never listed.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    dealt = stored(families.join(sizes, "family")
                   .select("id", "family", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")), "families")
    wanted = F.broadcast(dealt) if dealt.count() <= BROADCAST_ROWS else dealt

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = pa.array([shingler(t.as_py()).tobytes() for t in part.column(4)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:4], sets], names=["id", "family", "blocks", "block", "shingles"])

    # Of rows that repeat an id, the classes know only the id: all texts count.
    sets = (texts.join(wanted, "id").select("id", "family", "blocks", "block", "text")
            .mapInArrow(shingled, "id bigint, family bigint, blocks int, block int, shingles binary"))
    blocks = stored(sets.where(F.octet_length("shingles") > 0).groupBy("family", "blocks", "block")
                    .agg(F.collect_list("id").alias("ids"), F.collect_list("shingles").alias("sets")), "family-blocks")
    others = blocks.where("block + 1 < blocks").select("family", F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block"),
                                                       F.col("ids").alias("other_ids"), F.col("sets").alias("other_sets"))
    meetings = (blocks.select("ids", "sets", F.col("ids").alias("other_ids"), F.col("sets").alias("other_sets"))
                .unionByName(blocks.join(others, ["family", "block"]).select("ids", "sets", "other_ids", "other_sets")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for ids, sets, other_ids, other_sets in zip(*batch.columns):
                left, right = ([np.frombuffer(s.as_buffer(), np.uint64) for s in x.values] for x in (sets, other_sets))
                pairs += confirmed_links(left, ids.values.to_numpy(), right, other_ids.values.to_numpy(), percent)
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return meetings.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    depth: int = 3, block_shingles: int = 200_000) -> DataFrame:
    """The group of near-duplicates that every row of ``docs`` belongs to.

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` of their union in common.  Returns the id column,
    ``n_shingles`` (size of the set), ``component_id`` (smallest id reachable
    through links, the own one included) and ``kept`` (whether that is the own
    id).  A text without words has no shingles and is linked with nothing.  Null
    texts count as empty; rows without an id come back with null results.  Rows
    that repeat an id count as one document per different text.

    A pair at exactly 80 % shares a prefix of three hashes in at least one of
    the 16 orders with probability 0.99999, and of four with 0.9998.
    """
    texts = docs.select(column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text"))
    sketches = stored(_sketches(texts, words), "sketches")
    classes = (sketches.where("id IS NOT NULL AND key IS NOT NULL").groupBy("key")
               .agg(F.min(F.struct("id", "n", "labels", *SKETCH)).alias("c")).select("key", "c.*"))
    classes = stored(classes, "classes")
    twice = F.concat("labels", "labels")
    forest = (classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
              .select("tree", "id", twice.substr(F.col("tree") * (2 * HASHES // TREES) + 1, F.lit(2 * LONGEST_PREFIX)).alias("label"), *SKETCH))
    # Four standard errors below the threshold: nothing is decided here.
    share = percent / 100
    least = int(HASHES * (share - 4 * (share * (1 - share) / HASHES) ** 0.5))
    kin = connected_components(_kin(forest, depth, least)).select(F.col("node").alias("id"), F.col("component").alias("family"))
    links = _links_within(kin.join(classes.select("id", "n"), "id"), texts, words, percent, block_shingles)
    groups = (classes.select("key", "id").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("key", F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (sketches.select("id", "n", "key").join(groups, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group, and all rows without an id.

    Ids tell rows apart here: of rows that repeat an id, any one stays.
    """
    groups = near_duplicates(docs, words, percent, id_col, text_col)
    gone = groups.groupBy(column(id_col).alias("_id")).agg(F.bool_or("kept").alias("stays")).where("NOT stays")
    kept = docs.select(F.struct(*[column(x) for x in docs.columns]).alias("row"), column(id_col).alias("_id")).join(gone, "_id", "left_anti")
    first = F.row_number().over(Window.partitionBy("_id").orderBy("_id"))
    return kept.withColumn("copy", first).where("copy = 1 OR _id IS NULL").select("row.*")
