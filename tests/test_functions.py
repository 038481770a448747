"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.functions import (
    count_lines_containing, count_occurrences, empty_pieces, is_blank, parse_digits,
    parse_epoch_millis, parse_export_time, parse_iso_utc, payload_lines, split_fields,
    split_words, utc_month,
)

LINES = ["the cat the", " The cat.", "", "café\tit_s  the ", "  ", None]


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


@pytest.mark.parametrize("tokenizer,expected", [
    ("whitespace", [["the", "cat", "the"], ["The", "cat."], [], ["café", "it_s", "the"], [], None]),
    ("non_word", [["the", "cat", "the"], ["The", "cat"], [], ["caf", "it_s", "the"], [], None]),
    ("space", [["the", "cat", "the"], ["The", "cat."], [], ["café\tit_s", "the"], [], None]),
])
def test_split_words(spark, tokenizer, expected):
    assert _one(spark, LINES, split_words("v", tokenizer)) == expected


def test_no_break_space_belongs_to_words(spark):
    line = "a\u00a0b c"
    assert _one(spark, [line], split_words("v", "whitespace")) == [["a\u00a0b", "c"]]


@pytest.mark.parametrize("tokenizer,keep,drop", [
    ("whitespace", 5, 2),
    ("non_word", 6, 2),
    ("space", 7, 3),
])
def test_empty_pieces_totals(spark, tokenizer, keep, drop):
    values = [v for v in LINES if v is not None]
    got_keep = sum(_one(spark, values, empty_pieces("v", tokenizer, "keep")))
    got_drop = sum(_one(spark, values, empty_pieces("v", tokenizer, "drop_trailing")))
    assert (got_keep, got_drop) == (keep, drop)


@pytest.mark.parametrize("tokenizer,keep,java", [
    ("whitespace", 5, 2),
    ("non_word", 6, 2),
    ("space", 7, 3),
])
def test_split_words_empty_modes(spark, tokenizer, keep, java):
    values = [v for v in LINES if v is not None]
    for mode, expected in (("keep", keep), ("java", java)):
        pieces = _one(spark, values, split_words("v", tokenizer, mode))
        assert sum(p.count("") for p in pieces) == expected
    assert _one(spark, ["a b  "], split_words("v", "space", "java")) == [["a", "b"]]


def test_empty_pieces_example(spark):
    assert _one(spark, [" a b "], empty_pieces("v", "whitespace", "keep")) == [2]
    assert _one(spark, [" a b "], empty_pieces("v", "whitespace", "drop_trailing")) == [1]
    # A line of separators only gives no piece at all.
    assert _one(spark, ["   "], empty_pieces("v", "space", "drop_trailing")) == [0]


def test_blank(spark):
    assert _one(spark, ["", " \t\r\n\f\x0b", " ", " a "], is_blank("v")) == [True, True, False, False]


def test_count_occurrences(spark):
    values = ["http https httpd HTTP", "no links", "", None, "hthttpttp"]
    assert _one(spark, values, count_occurrences("v", "http")) == [3, 0, None, None, 1]
    with pytest.raises(ValueError):
        count_occurrences("v", "")


def test_count_lines_containing(spark):
    xml = "<minor />\n<minor/>\n &lt;minor /&gt; <minor /> <minor />\n"
    assert _one(spark, [xml], count_lines_containing("v", "<minor />")) == [2]


def test_parse_iso_utc(spark):
    values = ["2019-02-28T09:31:22Z", "2019-02-30T10:00:00Z", "2016-07-01 12:00:00",
              "unknown", "", None, "2019-02-28T09:31:22Z\n", "2019-02-28T24:00:00Z"]
    got = _one(spark, values, parse_iso_utc("v"))
    assert got[0] == datetime.datetime(2019, 2, 28, 9, 31, 22)
    assert got[1:] == [None] * 7


def test_parse_epoch_millis_and_digits(spark):
    values = ["1704067200000", " 1704067200000 ", "17724312e6", "-1", "", None, "abc",
              "1234567890123456", "12\n"]
    got = _one(spark, values, parse_epoch_millis("v"))
    assert got[:2] == [datetime.datetime(2024, 1, 1)] * 2
    assert got[2:] == [None] * 7
    octets = _one(spark, ["900", " 1500", "1.5e3", "-5", "N/A", "999999999999999999",
                          "9999999999999999999"], parse_digits("v", 18))
    assert octets == [900, 1500, None, None, None, 999999999999999999, None]


def test_parse_export_time(spark):
    got = _one(spark, ["2026-03-02 06:00:06", "2026-03-02T06:00:06", None], parse_export_time("v"))
    assert got == [datetime.datetime(2026, 3, 2, 6, 0, 6), None, None]


def test_utc_month(spark):
    df = spark.createDataFrame([(datetime.datetime(2020, 5, 31, 23, 59, 59),)], "t timestamp")
    assert df.select(utc_month("t")).first()[0] == datetime.date(2020, 5, 1)


def test_payload_lines_and_fields(spark):
    payload = "a,b,,\n\n" + ",".join(["x"] * 29) + ",\n" + "\u0000" * 5
    lines = _one(spark, [payload], payload_lines("v"))[0]
    assert lines == ["a,b,,", ",".join(["x"] * 29) + ","]
    sizes = _one(spark, lines + [",,,"], F.size(split_fields("v")))
    assert sizes == [2, 29, 0]
