"""Small API pieces: native XML reader, SQL over views, stored counts, formats."""

from __future__ import annotations

import uuid

from quarry.operators.words import format_word_lines, word_counts
from quarry.sources.tables import save_word_counts, sql_over_views
from quarry.sources.xml import parse_page_elements, read_xml_records
from quarry.streaming.runner import run_streams, write_stream_result

# Made-up dump with three pages; page 2 has an empty self-closing text and
# page 3 an escaped marker inside its text.
DUMP = """<mediawiki>
<page><title>A</title><id>1</id><revision><id>11</id><timestamp>2020-01-01T00:00:00Z</timestamp>
  <contributor><username>u7</username><id>7</id></contributor>
  <minor />
  <text xml:space="preserve">  two  http links http </text></revision></page>
<page><title>B</title><id>2</id><revision><id>12</id><timestamp>2020-01-03T00:00:00Z</timestamp>
  <contributor><ip>192.0.2.1</ip></contributor>
  <text bytes="0" xml:space="preserve" /></revision></page>
<page><title>C &amp; D</title><id>3</id><revision><id>13</id><timestamp>2020-01-02T00:00:00Z</timestamp>
  <contributor deleted="deleted" />
  <minor></minor>
  <text xml:space="preserve">&lt;minor /&gt;</text></revision></page>
</mediawiki>
"""


def _pages(rows):
    out = {}
    for page in rows:
        rev = page["revision"][0]
        out[page["id"]] = (page["title"], rev["id"], rev["minor"] is not None,
                           rev["text"] or None,
                           None if rev["contributor"] is None else rev["contributor"]["id"])
    return out


def test_native_reader_agrees_with_element_parse(spark, tmp_path):
    path = tmp_path / "dump.xml"
    path.write_text(DUMP, encoding="utf-8")
    native = _pages(read_xml_records(spark, str(path)).collect())
    elements = [(i, "<page>" + chunk.split("</page>")[0] + "</page>")
                for i, chunk in enumerate(DUMP.split("<page>")[1:], start=1)]
    parsed = parse_page_elements(spark.createDataFrame(elements, "page_seq bigint, xml string"))
    by_element = _pages([r["page"] for r in parsed.collect()])
    assert native == by_element
    assert by_element[1] == ("A", 11, True, "  two  http links http ", 7)
    assert by_element[2][3] is None and by_element[2][4] is None
    assert by_element[3] == ("C & D", 13, True, "<minor />", None)
    split = _pages(read_xml_records(spark, str(path), split=True).collect())
    assert split == by_element


def test_sql_over_views_and_stored_counts(spark, tmp_path):
    lines = spark.createDataFrame([("a b a",), (None,), ("b c",)], "line string")
    counts = word_counts(lines)
    name = f"counts_{uuid.uuid4().hex[:8]}"
    save_word_counts(counts, name)
    try:
        top = sql_over_views(spark, "SELECT word, count FROM v ORDER BY count DESC, word LIMIT 2",
                             v=spark.table(name))
        assert [tuple(r) for r in top.collect()] == [("a", 2), ("b", 2)]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_word_line_formats(spark):
    counts = spark.createDataFrame([("the", 3)], "word string, count bigint")
    assert [r[0] for r in format_word_lines(counts, "space").collect()] == ["the 3"]
    assert [r[0] for r in format_word_lines(counts, "colon").collect()] == ["the : 3"]
    assert [r[0] for r in format_word_lines(counts, "equals").collect()] == ["the=3"]


def test_console_stream_output(spark, tmp_path):
    folder = tmp_path / "lines"
    spark.createDataFrame([("x y x",)], "line string").write.parquet(str(folder))
    stream = spark.readStream.schema("line string").parquet(str(folder))
    query = write_stream_result(word_counts(stream), str(tmp_path / "checkpoint"), num_rows=5)
    run_streams(query)
    # The table itself goes to the JVM's standard output.
    progress = query.lastProgress
    assert "Console" in progress["sink"]["description"]
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1


def test_command_line_runner(spark, sf_dir, tmp_path):
    from quarry.__main__ import main
    out = str(tmp_path / "top3")
    main(["plans.words.top_words", sf_dir, "--param", "k=3", "--param", "tokenizer=non_word",
          "--out", out])
    got = [tuple(r) for r in spark.read.parquet(out).orderBy("count", ascending=False).collect()]
    assert len(got) == 3 and got[0][0] == "the"
