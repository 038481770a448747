"""Byte-pair encoding and decoding with content-defined chunk reuse.

Texts are cut into chunks where a rolling hash of the bytes before a space says
so.  A passage that many documents share is then cut alike wherever it stands,
and each task encodes it once.  Chunks are encoded on their own, so the tokens
around each cut are checked afterwards: a window over the join is encoded
again and widened until it agrees with what both chunks have at its edges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from quarry.llm.common import other_columns, text_or_empty

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters beyond these blocks may be classed differently by the two
#: libraries' Unicode versions; chunks that hold one go to the slower library.
_RARE = re.compile("[^\x00-ԯ -⁯€]")


def read_vocabulary(path: str | None = None) -> str:
    """The JSON of a byte-level BPE tokenizer; by default that in TOKENIZER_DIR.

    A few megabytes at most, so it travels to the tasks with their code.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder of one vocabulary, equal to the tokenizers library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte_of = _byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._bytes = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()
                       if token not in self.special} | {i: t.encode() for t, i in self.special.items()}
        self._vocabulary = vocabulary
        self._marks = re.compile("|".join(map(re.escape, self.special)) or "(?!)")

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        ranks = {token: i for i, token in self._bytes.items() if i not in self.special.values()}
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _exact(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if _RARE.search(text) or self._marks.search(text):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def pieces(self, ids: list[int]) -> list[bytes]:
        """The bytes that each token stands for."""
        return list(map(self._bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return b"".join(self.pieces(ids)).decode("utf-8", "replace")


def cut_points(data: bytes, mean_words: int) -> np.ndarray:
    """Byte offsets at which ``data`` is cut, decided by the eight bytes before each.

    Only spaces between two ASCII letters qualify, so no character and no
    special token is ever cut.
    """
    b = np.frombuffer(data, np.uint8)
    if len(b) < 32:
        return np.empty(0, np.int64)
    lower = b | 0x20
    letter = (lower >= 97) & (lower <= 122)
    at = np.flatnonzero((b[9:-1] == 32) & letter[8:-2] & letter[10:]) + 9
    rolled = np.zeros(len(at), np.uint64)
    for back in range(1, 9):
        rolled = rolled * np.uint64(257) + b[at - back]
    rolled *= np.uint64(0x9E3779B97F4A7C15)
    return at[rolled < np.uint64(2 ** 64 // mean_words)]


def _edge(text: str, words: int, last: bool) -> str:
    """The first or last few words of ``text``, each with the space before it."""
    at = len(text) if last else 0
    for _ in range(words):
        at = text.rfind(" ", 0, at) if last else text.find(" ", at + 1)
        if at < 0:
            return text
    return text[at:] if last else text[:at]


def join_chunks(left: str, left_ids: list[int], right: str, right_ids: list[int],
                encode: Callable[[str], list[int]]) -> tuple[int, list[int], int]:
    """Mend the join of two encoded chunks.

    Returns how many of the left chunk's last tokens go, the tokens that take
    their place, and how many of the right chunk's first tokens go.  The window
    grows until its outer words come out as they did in the chunks.
    """
    words = 1
    while True:
        tail, head = _edge(left, words, True), _edge(right, words, False)
        if tail == left and head == right:
            return len(left_ids), encode(left + right), len(right_ids)
        before, after, joined = encode(tail), encode(head), encode(tail + head)
        fits = left_ids[len(left_ids) - len(before):] == before and right_ids[:len(after)] == after
        if fits and joined == before + after:
            return 0, [], 0
        first, final = encode(_edge(tail, words - 1, False) if words > 1 else ""), encode(_edge(head, words - 1, True) if words > 1 else "")
        if fits and first and final and joined[:len(first)] == first and joined[-len(final):] == final:
            return len(before), joined, len(after)
        words *= 2


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks up to ``cache_chars``."""

    def __init__(self, encode: Callable[[str], list[int]], mean_words: int = 128, cache_chars: int = 4_000_000):
        self.encode, self.mean_words, self.cache_chars = encode, mean_words, cache_chars
        self.known: dict[str, list[int]] = {}
        self.held = 0
        self.encoded = 0

    def _chunk(self, chunk: str) -> list[int]:
        ids = self.known.get(chunk)
        if ids is None:
            ids = self.encode(chunk)
            self.encoded += 1
            if self.held > self.cache_chars:
                self.known.clear()
                self.held = 0
            self.known[chunk] = ids
            self.held += len(chunk)
        return ids

    def __call__(self, text: str) -> list[int]:
        data = text.encode()
        cuts = [0, *cut_points(data, self.mean_words).tolist(), len(data)]
        ids: list[int] = []
        last, last_ids = "", []
        for start, end in zip(cuts[:-1], cuts[1:]):
            chunk = data[start:end].decode()
            chunk_ids = self._chunk(chunk)
            if start:
                gone, mended, skipped = join_chunks(last, last_ids, chunk, chunk_ids, self.encode)
                if gone or skipped:
                    # The next join must see the tokens as they now stand.
                    del ids[len(ids) - gone:]
                    ids += mended
                    last, last_ids = last + chunk, last_ids[:len(last_ids) - gone] + mended + chunk_ids[skipped:]
                    ids += chunk_ids[skipped:]
                    continue
            ids += chunk_ids
            last, last_ids = chunk, chunk_ids
        return ids


def encode_documents(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                     mean_words: int = 128) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` in place of its text.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, as
    ``numpy.frombuffer(ids, "<u4")`` reads them.  They equal those of encoding
    the whole text at once, special tokens in the text included; nothing is
    added, cut or padded.  Null counts as empty and gives no ids.  Input columns
    with the names of the results are replaced.
    """
    vocabulary = vocabulary or read_vocabulary()
    kept = other_columns(docs, text_col, "n_tokens", "token_ids")
    source = docs.select(*[F.col(f"`{name}`") for name in kept], text_or_empty(text_col).alias("token_ids"))
    schema = StructType([*source.schema.fields[:-1], StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(Codec(vocabulary).encode, mean_words)
        for part in _slices(batches):
            ids = [np.array(encoder(text.as_py()), "<u4") for text in part.column(part.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=[*part.schema.names[:-1], "n_tokens", "token_ids"])

    return source.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its ``token_ids`` stand for (null: empty)."""
    vocabulary = vocabulary or read_vocabulary()
    kept = other_columns(encoded, "text", "token_ids")
    source = encoded.select(*[F.col(f"`{name}`") for name in kept], "token_ids")
    schema = StructType([*source.schema.fields, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for part in _slices(batches):
            texts = [codec.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in part.column(part.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return source.mapInArrow(run, schema)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Small pieces of each batch, so that long texts don't pile up."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
