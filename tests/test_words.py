"""Word-frequency jobs against reference SQL, plus order and bound checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows, sql_rows
from quarry.operators import words as W
from quarry.plans import words as P

EXACT = [
    ("top_words", P.top_words, P.TOP_WORDS_SQL),
    ("top_words_space_split", P.top_words_space_split, P.TOP_WORDS_SPACE_SPLIT_SQL),
    ("word_counts_whitespace", P.word_counts_whitespace, P.WORD_COUNTS_WHITESPACE_SQL),
    ("word_counts_non_word", P.word_counts_non_word, P.WORD_COUNTS_NON_WORD_SQL),
    ("word_counts_space", P.word_counts_space, P.WORD_COUNTS_SPACE_SQL),
    ("empty_token_counts", P.empty_token_counts, P.EMPTY_TOKEN_COUNTS_SQL),
    ("sorted_vocabulary", P.sorted_vocabulary, P.SORTED_VOCABULARY_SQL),
    ("lines_containing", P.lines_containing, P.LINES_CONTAINING_SQL),
    ("top_words_per_file", P.top_words_per_file, P.TOP_WORDS_PER_FILE_SQL),
    ("file_line_stats", P.file_line_stats, P.FILE_LINE_STATS_SQL),
    ("repeated_line_texts", P.repeated_line_texts, P.REPEATED_LINE_TEXTS_SQL),
    ("word_lookup", P.word_lookup, P.WORD_LOOKUP_SQL),
    ("top_words_from_table", P.top_words_from_table, P.TOP_WORDS_NON_WORD_SQL),
    ("top_long_words", P.top_long_words, P.TOP_LONG_WORDS_SQL),
    ("top_word_pairs", P.top_word_pairs, P.TOP_WORD_PAIRS_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same_rows(rows(job(spark, data_dir)), sql_rows(data_dir, sql))


def test_top_words_order(spark, sf_dir):
    got = rows(P.top_words(spark, sf_dir))
    assert got == sql_rows(sf_dir, P.TOP_WORDS_SQL)
    assert got == sorted(got, key=lambda r: (-r[1], r[0].encode("utf-8")))


def test_sorted_vocabulary_ranks(spark, sf_dir):
    got = rows(P.sorted_vocabulary(spark, sf_dir))
    assert [r[0] for r in got] == list(range(1, len(got) + 1))


def test_ranking_spans_partitions(spark, tmp_path):
    # Many partitions: ranks must still be 1..n in count-then-word order.
    counts = spark.createDataFrame([(f"w{i % 97}", i % 13) for i in range(500)],
                                   "word string, count bigint").repartition(16)
    ranked = W.sorted_vocabulary(counts, str(tmp_path / "rank")).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    keys = [(-r["count"], r["word"]) for r in ranked]
    assert keys == sorted(keys)


def test_top_k_ties_at_cut(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("d", 5)], "word string, count bigint")
    assert [tuple(r) for r in W.top_words(counts, 3).collect()] == [("d", 5), ("a", 2), ("b", 2)]


def test_top_words_per_file_salted_equals_plain(spark, sf_dir):
    lines = P.corpus(spark, sf_dir).select("source_file", "line")
    got = rows(W.top_words_per_file(lines, 10))
    assert_same_rows(got, sql_rows(sf_dir, P.TOP_WORDS_PER_FILE_SQL))


def test_approx_vocabulary_size(spark, data_dir):
    est = P.approx_vocabulary_size(spark, data_dir).first()[0]
    exact = sql_rows(data_dir, f"SELECT count(*) FROM ({P.WORD_COUNTS_WHITESPACE_SQL})")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, data_dir):
    exact = dict(sql_rows(data_dir, P.WORD_COUNTS_WHITESPACE_SQL))
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c100 = ranked[99] if len(ranked) >= 100 else 0
    # Split the lines over many partitions so the per-partition pruning acts.
    lines = P.corpus(spark, data_dir).select("line").repartition(8)
    got = rows(W.approx_top_words(lines, 100, 0.001))
    assert len(got) <= 100
    assert got == sorted(got, key=lambda r: (-r[1], r[0].encode("utf-8")))
    for word, est in got:
        assert abs(est - exact[word]) <= 0.001 * total
        assert exact[word] >= c100 - 0.002 * total
    returned = {w for w, _ in got}
    for word, count in exact.items():
        if count > c100 + 0.002 * total:
            assert word in returned


def test_word_lookup_counts_repeats_once(spark, sf_dir, tmp_path):
    counts = W.word_counts(P.corpus(spark, sf_dir).select("line"))
    got = rows(W.word_lookup(counts, ["the", "the", "no_such_word"]))
    assert sorted(got)[0][0] == "no_such_word" and sorted(got)[0][1] == 0
    assert len(got) == 2


def test_lookup_layout_is_clustered(spark, sf_dir, tmp_path):
    from quarry.sources.sinks import write_word_lookup
    path = str(tmp_path / "lookup")
    write_word_lookup(W.word_counts(P.corpus(spark, sf_dir).select("line")), path, partitions=4)
    parts = spark.read.parquet(path).select("word", F.input_file_name().alias("p"))
    # Every word appears in exactly one file and files cover disjoint ranges.
    ranges = parts.groupBy("p").agg(F.min("word").alias("lo"), F.max("word").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in ranges)
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 < lo2


def test_stored_table_job_cleans_up_and_repeats(spark, sf_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    first = rows(P.top_words_from_table(spark, sf_dir))
    second = rows(P.top_words_from_table(spark, sf_dir))
    assert first == second
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_external_table_leaves_files(spark, sf_dir, tmp_path):
    folder = tmp_path / "text"
    P.corpus(spark, sf_dir).where("line IS NOT NULL").select("line").write.text(str(folder))
    listing = sorted(os.listdir(folder))
    sizes = [os.path.getsize(folder / f) for f in listing]
    got = rows(P.top_words_external_table(spark, str(folder)))
    assert_same_rows(got, sql_rows(sf_dir, P.TOP_WORDS_NON_WORD_SQL))
    assert sorted(os.listdir(folder)) == listing
    assert [os.path.getsize(folder / f) for f in listing] == sizes


def test_empty_input(spark):
    lines = spark.createDataFrame([], "line string")
    assert W.top_words(W.word_counts(lines)).collect() == []
    assert [tuple(r)[2] for r in W.empty_token_counts(lines).collect()] == [0] * 6


def test_lines_containing_rejects_empty_needle(spark, sf_dir):
    with pytest.raises(ValueError):
        P.lines_containing(spark, sf_dir, needle="")


def test_plan_prunes_and_pushes(spark, sf_dir):
    plan = P.lines_containing(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line), StringContains(line,http)]" in plan
    counts = P.top_words(spark, sf_dir)
    text = counts._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text and "PythonUDF" not in text
    assert "ReadSchema: struct<line:string>" in text


def test_word_pairs_stay_inside_lines(spark):
    lines = spark.createDataFrame([("a b c",), ("c a",), ("",), (None,), ("solo",)], "line string")
    got = sorted(tuple(r) for r in W.word_pair_counts(lines).collect())
    assert got == [("a", "b", 1), ("b", "c", 1), ("c", "a", 1)]


def test_salted_top_k_per_group_equals_plain(spark):
    from quarry.operators.ranking import top_k_per_group
    counts = spark.createDataFrame(
        [(f"f{i % 3}", f"w{i % 41}", (i * 7) % 11) for i in range(600)],
        "source_file string, word string, count bigint").dropDuplicates(["source_file", "word"])
    order = W.word_order()
    salted = rows(top_k_per_group(counts, ["source_file"], 5, order, salt_col="word", buckets=7))
    plain = rows(top_k_per_group(counts, ["source_file"], 5, order))
    assert sorted(salted) == sorted(plain)


def test_top_words_of_text_files_equal_the_table_form(spark, sf_dir, tmp_path):
    path = str(tmp_path / "text")
    P.corpus(spark, sf_dir).where("line IS NOT NULL").select("line").write.text(path)
    assert rows(P.top_words_in_files(spark, path)) == rows(P.top_words(spark, sf_dir))


def test_distinctive_words_of_plain_files(spark, data_dir, tmp_path):
    lines = duck(data_dir).execute("SELECT source_file, line FROM corpus_lines WHERE line IS NOT NULL").fetchall()
    files = {}
    for name, line in lines:
        files.setdefault(name, []).append(line)
    # A folder and a file whose names need escaping in a URL.
    root = tmp_path / "texts 1+1%"
    for name, own in files.items():
        path = root / "é +b" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(x + "\n" for x in own).encode())
    got = [(r[0].removeprefix("é +b/"), *r[1:]) for r in rows(P.distinctive_words_in_files(spark, str(root)))]
    want = sql_rows(data_dir, P.DISTINCTIVE_WORDS_SQL)
    assert len(got) == 10 * len(files) and sorted(r[:5] for r in got) == sorted(r[:5] for r in want)
    assert {r[:2]: r[5] for r in got} == pytest.approx({r[:2]: r[5] for r in want})
