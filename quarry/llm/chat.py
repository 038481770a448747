"""Chat formatting as a prefix tree with attention intervals.

Conversations that share their initial turns are laid out depth first, shared
turns once.  Each turn knows its position ids and which token intervals of the
sequence are its ancestors, so every conversation in the tree can be trained on
as if it stood alone.  Trees are packed into sequences of bounded length; one
larger than that goes on in the next sequence, which repeats the open path.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import Codec, read_vocabulary
from quarry.llm.common import column

_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")
_HIDDEN = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_SHOWN = {v: k for k, v in _HIDDEN.items()}

PACKED = ("token_ids array<int>, position_ids array<int>, "
          "turns array<struct<start:int,end:int,loss_start:int,loss_end:int,sees:array<struct<start:int,end:int>>>>, "
          "conversations array<struct<conv_id:bigint,turn:int>>")
READ = "conv_id bigint, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars bigint"


def escape(text: str) -> str:
    """Hide what could be read as markup; the result holds no angle bracket."""
    return re.sub(r"[\\<>]", lambda m: _HIDDEN[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lg]", lambda m: _SHOWN[m[0]], text)


def _extended(intervals: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Intervals plus one more at their end, joined where they touch."""
    if intervals and intervals[-1][1] == start:
        return [*intervals[:-1], (intervals[-1][0], end)]
    return [*intervals, (start, end)]


class TreePacker:
    """Lays out conversations that arrive in the order of their turns."""

    def __init__(self, codec: Codec, max_tokens: int, max_conversations: int):
        self.codec, self.max_tokens, self.max_conversations = codec, max_tokens, max_conversations
        self._clear()

    def _clear(self) -> None:
        self.ids, self.positions, self.turns, self.conversations = [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # open turns and their numbers

    def _encoded(self, role: str, text: str) -> tuple[list[int], int, int]:
        head = self.codec.encode(f"<turn {escape(role)}>")
        body = self.codec.encode(escape(text))
        return head + body + self.codec.encode("</turn>\n"), len(head), len(head) + len(body)

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> Iterator[dict]:
        """Lay out one conversation; gives the sequence before it if that is full."""
        if self.conversations and (len(self.ids) >= self.max_tokens or len(self.conversations) >= self.max_conversations):
            yield self.packed()
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            ids, loss_start, loss_end = self._encoded(role, text)
            start, end = len(self.ids), len(self.ids) + len(ids)
            position, sees = 0, []
            if self.path:
                parent = self.turns[self.path[-1][1]]
                position = self.positions[parent["end"] - 1] + 1
                sees = _extended(parent["sees"], parent["start"], parent["end"])
            if role != "assistant":
                loss_start = loss_end = 0
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": end, "loss_start": start + loss_start, "loss_end": start + loss_end, "sees": sees})
            self.ids += ids
            self.positions += range(position, position + len(ids))
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1] if turns else -1})

    def packed(self) -> dict:
        turns = [t | {"sees": [{"start": a, "end": b} for a, b in t["sees"]]} for t in self.turns]
        out = {"token_ids": self.ids, "position_ids": self.positions, "turns": turns, "conversations": self.conversations}
        self._clear()
        return out


def format_conversations(rows: DataFrame, vocabulary: str | None = None, max_tokens: int = 32_768,
                         max_conversations: int = 4_096) -> DataFrame:
    """Training sequences for ``rows`` (conv_id, turn, role, text).

    Each turn becomes ``<turn role>text</turn>`` and a line break, with
    backslashes and angle brackets of the text escaped.  A sequence holds
    ``token_ids``, ``position_ids`` (those a conversation would have alone) and
    ``turns``: its token range, the range of an assistant's text to learn from
    (empty for others), and ``sees``, the ranges of its ancestors, which it may
    attend to besides its own earlier tokens.  ``conversations`` names the last
    turn of each conversation.  A sequence ends after the conversation that
    takes it to ``max_tokens``; none is ever cut.

    Turns come by number, then role and text where numbers repeat; null roles
    and texts count as empty.  Conversations are brought together by sorting on
    their turns' hashes, so even one that opens a third of all of them spreads
    over many tasks.
    """
    vocabulary = vocabulary or read_vocabulary()
    turn = F.struct(column("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = (rows.groupBy(column("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = TreePacker(Codec(vocabulary), max_tokens, max_conversations)
        for batch in batches:
            for conv_id, roles, texts in zip(*batch.columns):
                for sequence in packer.add(conv_id.as_py(), list(zip(roles.as_py(), texts.as_py()))):
                    yield _batch(sequence)
        if packer.conversations:
            yield _batch(packer.packed())

    return ordered.mapInArrow(run, PACKED)


def _batch(sequence: dict) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("sees", pa.list_(span))])
    schema = pa.schema([("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("turns", pa.list_(turn)),
                        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))])
    return pa.RecordBatch.from_pylist([sequence], schema)


def read_conversations(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Conversations as a model would see them in ``sequences``.

    Follows each conversation's attention intervals and decodes them.  Returns
    conv_id, turns (role, text), ``loss_text`` (all text under the loss mask,
    unescaped) and ``formatted_chars`` (length of the formatted conversation).
    """
    vocabulary = vocabulary or read_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, turns, conversations = [c[i] for c in batch.columns]
                yield from _read(codec, ids.values.to_numpy(), turns.as_py(), conversations.as_py())

    return sequences.select("token_ids", "turns", "conversations").mapInArrow(run, READ)


def _read(codec: Codec, ids: np.ndarray, turns: list[dict], conversations: list[dict], rows: int = 256) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
    # Conversations share turns: each token and each text to learn from is decoded once for all of them.
    pieces = codec.pieces(ids.tolist())
    data, ends = b"".join(pieces), np.cumsum([0, *map(len, pieces)])

    def decoded(spans: list[tuple[int, int]]) -> str:
        return b"".join(data[ends[a]:ends[b]] for a, b in spans).decode("utf-8", "replace")

    learned = [t for t in turns if t["loss_end"] > t["loss_start"]]
    starts = [t["start"] for t in learned]
    losses = [unescape(decoded([(t["loss_start"], t["loss_end"])])) for t in learned]
    out = []
    for conversation in conversations:
        spans = []
        if conversation["turn"] >= 0:
            last = turns[conversation["turn"]]
            spans = [(s["start"], s["end"]) for s in last["sees"]] + [(last["start"], last["end"])]
        text = decoded(spans)
        loss_text = "".join(x for a, b in spans for x in losses[bisect_left(starts, a):bisect_left(starts, b)])
        out.append({"conv_id": conversation["conv_id"],
                    "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)],
                    "loss_text": loss_text, "formatted_chars": len(text)})
        if len(out) == rows:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)
