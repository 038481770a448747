"""Strict parsing of the time and number formats found in the sources.

Every parser returns null instead of failing, so bad input is quarantined by
a null test rather than stopping a job under ANSI mode.  The results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly YYYY-MM-DDTHH:MM:SSZ; the date and time must also exist.
ISO_UTC_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\\z"
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# Export times: yyyy-MM-dd HH:mm:ss in UTC.
EXPORT_TIME_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
EXPORT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ssX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(value: Column | str) -> Column:
    """A wiki timestamp as a UTC instant, or null when not strictly valid."""
    value = _col(value)
    return F.when(value.rlike(ISO_UTC_REGEX),
                  F.try_to_timestamp(value, F.lit(ISO_UTC_PATTERN)))


def digits(value: Column | str, max_digits: int) -> Column:
    """The value trimmed of spaces when it is 1 to ``max_digits`` ASCII digits."""
    trimmed = F.trim(_col(value))
    return F.when(trimmed.rlike(f"^[0-9]{{1,{max_digits}}}\\z"), trimmed)


def parse_digits(value: Column | str, max_digits: int = 18) -> Column:
    """A non-negative integer written as plain digits, else null."""
    return digits(value, max_digits).cast("bigint")


def parse_epoch_millis(value: Column | str) -> Column:
    """Epoch milliseconds written as 1 to 15 digits, as a UTC instant."""
    return F.timestamp_millis(parse_digits(value, 15))


def parse_export_time(value: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, else null."""
    value = _col(value)
    return F.when(value.rlike(EXPORT_TIME_REGEX),
                  F.try_to_timestamp(F.concat(value, F.lit("Z")),
                                     F.lit(EXPORT_TIME_PATTERN)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def minute_floor(ts: Column | str) -> Column:
    """The instant truncated to its epoch-aligned minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 60) * 60)
