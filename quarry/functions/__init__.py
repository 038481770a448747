"""Column -> Column building blocks: tokenizers, strict parsers, record fields."""

from quarry.functions.records import (
    RECORD_FIELDS, address, field, payload_lines, split_fields,
)
from quarry.functions.text import (
    TOKENIZERS, WHITESPACE_CHARS, count_lines_containing, count_occurrences,
    contains_literal, empty_pieces, is_blank, split_pieces, split_words,
    tokenizer_pattern, word_count,
)
from quarry.functions.times import (
    minute_floor, parse_digits, parse_epoch_millis, parse_export_time,
    parse_iso_utc, utc_date, utc_month,
)

__all__ = [
    "RECORD_FIELDS", "TOKENIZERS", "WHITESPACE_CHARS", "address",
    "contains_literal", "count_lines_containing", "count_occurrences",
    "empty_pieces", "field", "is_blank", "minute_floor", "parse_digits",
    "parse_epoch_millis", "parse_export_time", "parse_iso_utc",
    "payload_lines", "split_fields", "split_pieces", "split_words",
    "tokenizer_pattern", "utc_date", "utc_month", "word_count",
]
