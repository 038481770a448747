"""Tokenizers and counters on random strings against plain Python versions."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions import count_occurrences, empty_pieces, split_words

# Separators of every tokenizer, a no-break space, accents, digits,
# underscore, punctuation and the letters of the link needle.
ALPHABET = " \t\n\x0b\f\r\xa0aéZ_1-.htp"
PATTERNS = {
    "whitespace": "[ \t\n\x0b\f\r]+",
    "non_word": "[^A-Za-z0-9_]+",
    "space": " ",
}

lines = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


def _collect(spark, values, exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


def _java_split(pattern, value):
    pieces = re.split(pattern, value)
    if len(pieces) == 1:
        return pieces
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=15, deadline=None)
@given(lines)
def test_split_words_match_python(spark, values):
    exprs = [split_words("v", t) for t in PATTERNS]
    for value, row in zip(values, _collect(spark, values, exprs)):
        for i, pattern in enumerate(PATTERNS.values()):
            assert row[i] == [w for w in re.split(pattern, value) if w != ""]


@settings(max_examples=15, deadline=None)
@given(lines)
def test_empty_pieces_match_python(spark, values):
    exprs = []
    for t in PATTERNS:
        exprs += [empty_pieces("v", t, "keep"), empty_pieces("v", t, "drop_trailing"),
                  split_words("v", t, "java")]
    for value, row in zip(values, _collect(spark, values, exprs)):
        for i, pattern in enumerate(PATTERNS.values()):
            keep, drop, java = row[3 * i], row[3 * i + 1], row[3 * i + 2]
            assert keep == re.split(pattern, value).count("")
            assert java == _java_split(pattern, value)
            assert drop == _java_split(pattern, value).count("")


@settings(max_examples=15, deadline=None)
@given(lines)
def test_link_count_matches_python(spark, values):
    for value, row in zip(values, _collect(spark, values, [count_occurrences("v", "http")])):
        assert row[0] == (value.count("http") if value else None)


RECORD_ALPHABET = ",a1 \r\x00\n"
records = st.lists(st.text(alphabet=RECORD_ALPHABET, max_size=25), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(records)
def test_fields_and_lines_match_python(spark, values):
    from pyspark.sql import functions as F

    from quarry.functions import payload_lines, split_fields
    got = _collect(spark, values, [F.size(split_fields("v")), payload_lines("v")])
    for value, row in zip(values, got):
        stripped = value.rstrip(",")
        assert row[0] == (len(stripped.split(",")) if stripped else 0)
        assert row[1] == [line for line in value.replace("\x00", "").split("\n") if line]
