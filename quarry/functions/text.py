"""Column functions over text: tokenizers, blank tests and substring counts.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters that separate words: space, tab, line feed,
# vertical tab, form feed and carriage return.  No-break space and other
# Unicode spaces belong to words.
WHITESPACE_CHARS = " \t\n\x0b\f\r"

# Java regular expressions for the three ways of splitting a line into words.
TOKENIZER_PATTERNS = {
    "whitespace": "[ \\t\\n\\x0B\\f\\r]+",
    "non_word": "[^A-Za-z0-9_]+",
    "space": " ",
}

TOKENIZERS = tuple(TOKENIZER_PATTERNS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenizer_pattern(tokenizer: str) -> str:
    try:
        return TOKENIZER_PATTERNS[tokenizer]
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {TOKENIZERS}") from None


def split_pieces(line: Column | str, tokenizer: str = "whitespace") -> Column:
    """All pieces between separators, leading and trailing empty ones kept.

    An empty line gives one empty piece; a null line gives null.
    """
    return F.split(_col(line), tokenizer_pattern(tokenizer), -1)


def split_words(line: Column | str, tokenizer: str = "whitespace",
                empty: str = "drop") -> Column:
    """The words of a line as an array (null for a null line).

    ``empty`` says what happens to empty pieces: ``drop`` (default) removes
    them all; ``keep`` keeps every piece, as SQL ``split`` does; ``java``
    removes only trailing empty pieces, except that a line where the
    separator never matches stays one piece, as Java's ``String.split`` does.
    """
    pieces = split_pieces(line, tokenizer)
    if empty == "drop":
        return F.filter(pieces, lambda piece: piece != F.lit(""))
    if empty == "keep":
        return pieces
    if empty != "java":
        raise ValueError(f"unknown empty mode {empty!r}; use 'drop', 'keep' or 'java'")
    last_filled = F.array_position(
        F.transform(F.reverse(pieces), lambda piece: piece != F.lit("")), True)
    kept = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(pieces) - last_filled + 1)
    return F.when(F.size(pieces) == 1, pieces).otherwise(F.slice(pieces, 1, kept))


def word_count(line: Column | str, tokenizer: str = "whitespace") -> Column:
    """Number of words in a line; null for a null line."""
    return F.array_size(split_words(line, tokenizer))


def empty_pieces(line: Column | str, tokenizer: str, mode: str) -> Column:
    """How many empty pieces a split counts as words.

    ``keep``: every empty piece, leading and trailing included.
    ``drop_trailing``: trailing empty pieces are removed, except that a line
    in which the separator never matches stays one piece, itself.
    """
    pieces = split_pieces(line, tokenizer)
    empties = F.size(F.filter(pieces, lambda piece: piece == F.lit("")))
    if mode == "keep":
        return empties
    if mode != "drop_trailing":
        raise ValueError(f"unknown mode {mode!r}; use 'keep' or 'drop_trailing'")
    # 1-based position, counted from the end, of the last non-empty piece.
    last_filled = F.array_position(
        F.transform(F.reverse(pieces), lambda piece: piece != F.lit("")), True)
    trailing = F.when(last_filled == 0, F.size(pieces)).otherwise(last_filled - 1)
    return F.when(F.size(pieces) == 1, empties).otherwise(empties - trailing)


def is_blank(line: Column | str) -> Column:
    """True when a non-null line holds only the six white-space characters."""
    return ~_col(line).rlike("[^ \\t\\n\\x0B\\f\\r]")


def count_occurrences(text: Column | str, needle: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal needle.

    Null when the text is null or empty; 0 when the needle never occurs.
    """
    if not needle:
        raise ValueError("needle must be a non-empty string")
    body = F.nullif(_col(text), F.lit(""))
    removed = F.length(body) - F.length(F.replace(body, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("bigint")


def contains_literal(text: Column | str, needle: str) -> Column:
    """Case-sensitive literal substring test; rejects an empty needle."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return _col(text).contains(needle)


def lines_of(text: Column | str) -> Column:
    """Split a multi-line value at line feeds."""
    return F.split(_col(text), "\n", -1)


def count_lines_containing(text: Column | str, marker: str) -> Column:
    """Number of lines of a multi-line value that contain ``marker``."""
    return F.size(F.filter(lines_of(text), lambda line: line.contains(marker)))
