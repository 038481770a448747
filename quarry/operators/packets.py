"""Operators over flow datagrams: each payload packs several CSV records.

A payload may carry NUL padding, blank lines, a trailing line break, a record
cut off mid-way, or records with a trailing comma.  Records are the non-empty
lines after removing NULs; a record is valid when it has exactly 29 fields
once trailing empty fields are dropped.  Everything is array and string
expressions, so it runs per row with no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import (
    FIELD_DST, FIELD_OCTETS, FIELD_SRC, FIELD_START_MS, RECORD_FIELDS, address, field,
    payload_lines, split_fields,
)
from quarry.functions.times import digits, minute_floor, parse_digits, parse_epoch_millis


def packet_records(packets: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per record: ``packet_id, record_no, record, field_count, is_valid``."""
    exploded = packets.select(*keep, "packet_id",
                              F.posexplode(payload_lines("payload")).alias("pos", "record"))
    field_count = F.size(split_fields("record")).cast("bigint")
    return exploded.select(
        *keep, "packet_id",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        "record",
        field_count.alias("field_count"),
        (field_count == RECORD_FIELDS).alias("is_valid"),
    )


def record_flows(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed flows of valid records; records without a start time drop out."""
    fields = split_fields("record")
    return (records.where("is_valid").select(
        *keep, "packet_id", "record_no",
        parse_epoch_millis(field(fields, FIELD_START_MS)).alias("event_time"),
        address(field(fields, FIELD_SRC)).alias("src"),
        address(field(fields, FIELD_DST)).alias("dst"),
        parse_digits(field(fields, FIELD_OCTETS), 18).alias("octets"),
    ).where(F.col("event_time").isNotNull()))


def packet_flows(packets: DataFrame) -> DataFrame:
    """``packet_id, record_no, received_at, event_time, src, dst, octets``."""
    flows = record_flows(packet_records(packets, keep=["received_at"]), keep=["received_at"])
    return flows.select("packet_id", "record_no", "received_at", "event_time",
                        "src", "dst", "octets")


def with_batch_start(packets: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Adds ``batch_start``: the one-minute receive batch of each packet."""
    return packets.withColumn("batch_start", minute_floor(time_col))


def packet_validity(packets: DataFrame, group: Iterable[str] = ("batch_start",)) -> DataFrame:
    """Per group: packets, records, wrong field counts, unreadable start times
    and valid records.  Counted per packet row first, then summed."""
    lines = payload_lines("payload")

    def is_valid_shape(line):
        return F.size(split_fields(line)) == RECORD_FIELDS

    def has_time(line):
        return digits(field(split_fields(line), FIELD_START_MS), 15).isNotNull()

    per_packet = packets.select(
        *group,
        F.size(lines).alias("records"),
        F.size(F.filter(lines, lambda l: ~is_valid_shape(l))).alias("bad_field_count"),
        F.size(F.filter(lines, lambda l: is_valid_shape(l) & ~has_time(l))).alias("bad_time"),
    )
    return per_packet.groupBy(*group).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("bad_field_count").cast("bigint").alias("bad_field_count"),
        F.sum("bad_time").cast("bigint").alias("bad_time"),
        (F.sum("records") - F.sum("bad_field_count") - F.sum("bad_time"))
        .cast("bigint").alias("valid"),
    )
