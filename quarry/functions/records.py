"""Column functions for comma-separated flow records and datagram payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of fields in a well-formed datagram record.
RECORD_FIELDS = 29

# Field positions (0-based) shared by the CSV export and the datagram records.
FIELD_EXPORT_TIME = 1
FIELD_START_MS = 3
FIELD_SRC = 9
FIELD_DST = 10
FIELD_OCTETS = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_lines(payload: Column | str) -> Column:
    """Records of a datagram: NUL characters removed, split at line feeds,
    empty lines skipped."""
    cleaned = F.replace(_col(payload), F.lit("\u0000"), F.lit(""))
    return F.filter(F.split(cleaned, "\n", -1), lambda line: line != F.lit(""))


def split_fields(record: Column | str) -> Column:
    """Comma-separated fields with trailing empty fields removed (no quoting).

    A record made only of commas has no fields at all.
    """
    stripped = F.regexp_replace(_col(record), ",+\\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, ",", -1))


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, null when the record is shorter."""
    return F.get(_col(fields), position)


def address(value: Column | str) -> Column:
    """An address field trimmed of spaces, null when empty."""
    return F.nullif(F.trim(_col(value)), F.lit(""))
