"""Word-frequency jobs over the ``corpus_lines`` table.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  ``data_dir`` is the folder holding ``corpus_lines.parquet``.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect,
over a view named ``corpus_lines``); the test suite runs them as an
independent check of the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import words as W
from quarry.session import work_path
from quarry.sources.sinks import materialize, write_word_lookup
from quarry.sources.tables import (
    external_text_table, load_text_table, read_folder_lines, read_lines, read_table, save_word_counts,
    scratch_database,
)

DEFAULT_LOOKUP_WORDS = ("the", "The", "of", "quot", "amp", "no_such_word")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def top_words(spark: SparkSession, data_dir: str, k: int = 100,
              tokenizer: str = "whitespace") -> DataFrame:
    """The k most frequent white-space-separated words, exact counts."""
    counts = W.word_counts(corpus(spark, data_dir).select("line"), tokenizer)
    return W.top_words(counts, k)


def top_words_in_files(spark: SparkSession, path: str, k: int = 100,
                       tokenizer: str = "whitespace") -> DataFrame:
    """``top_words`` over plain text files: one file, a folder or a pattern."""
    return W.top_words(W.word_counts(read_lines(spark, path), tokenizer), k)


def distinctive_words_in_files(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each plain text file under ``folder``."""
    words = W.tokenize(read_folder_lines(spark, folder), keep=["source_file"])
    return W.distinctive_words(words, work_path(spark, "distinctive_words"), k)


def top_words_space_split(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words when lines split only at single spaces."""
    return top_words(spark, data_dir, k, tokenizer="space")


def word_counts_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every white-space-separated word."""
    return W.word_counts(corpus(spark, data_dir).select("line"), "whitespace")


def word_counts_non_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every run of ASCII letters, digits and underscore."""
    return W.word_counts(corpus(spark, data_dir).select("line"), "non_word")


def word_counts_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every word between single spaces."""
    return W.word_counts(corpus(spark, data_dir).select("line"), "space")


def empty_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty tokens per tokenizer under the keep and drop-trailing rules."""
    return W.empty_token_counts(corpus(spark, data_dir).select("line"))


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole white-space vocabulary with 1-based ranks, in rank order."""
    counts = W.word_counts(corpus(spark, data_dir).select("line"), "whitespace")
    return W.sorted_vocabulary(counts, work_path(spark, "sorted_vocabulary"))


def lines_containing(spark: SparkSession, data_dir: str, needle: str = "http") -> DataFrame:
    """Ids of the lines containing ``needle`` (literal, case-sensitive)."""
    return W.lines_containing(corpus(spark, data_dir), needle)


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent white-space words of each source file."""
    return W.top_words_per_file(corpus(spark, data_dir).select("source_file", "line"), k)


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, null-line, blank-line, character and word counts per file."""
    return W.file_line_stats(corpus(spark, data_dir).select("source_file", "line"))


def repeated_line_texts(spark: SparkSession, data_dir: str, min_rows: int = 2) -> DataFrame:
    """Non-blank line texts occurring on several rows, with file spread."""
    return W.repeated_line_texts(corpus(spark, data_dir).select("source_file", "line"), min_rows)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct white-space words (about 1% error)."""
    return W.approx_vocabulary_size(corpus(spark, data_dir).select("line"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100,
                     epsilon: float = 0.001) -> DataFrame:
    """Approximate top-k words, each count within ``epsilon * N``."""
    return W.approx_top_words(corpus(spark, data_dir).select("line"), k, epsilon)


def word_lookup(spark: SparkSession, data_dir: str,
                words: Iterable[str] = DEFAULT_LOOKUP_WORDS) -> DataFrame:
    """Store counts clustered by word, then answer point lookups from them."""
    path = work_path(spark, "word_lookup")
    counts = W.word_counts(corpus(spark, data_dir).select("line"), "whitespace")
    write_word_lookup(counts, path)
    return W.word_lookup(spark.read.parquet(path), words)


def top_word_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent pairs of adjacent white-space words in a line."""
    return W.top_word_pairs(W.word_pair_counts(corpus(spark, data_dir).select("line")), k)


def _stored_count_report(spark: SparkSession, data_dir: str, k: int,
                         longer_than: int | None) -> DataFrame:
    work = work_path(spark, "word_table")
    lines = corpus(spark, data_dir).select("line")
    with scratch_database(spark, f"{work}/db") as db:
        load_text_table(spark, lines, f"{db}.docs")
        save_word_counts(W.word_counts(spark.table(f"{db}.docs"), "non_word"), f"{db}.word_count")
        counts = W.read_counts(spark, f"{db}.word_count")
        if longer_than is None:
            top = W.top_words(counts, k)
        else:
            top = W.top_long_words(counts, k, longer_than)
        # The scratch tables are dropped on exit, so keep the answer first.
        return materialize(top, f"{work}/result")


def top_words_from_table(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Load lines into a managed table, store all non-word counts as a table,
    answer the top-k from it, then drop the scratch tables."""
    return _stored_count_report(spark, data_dir, k, None)


def top_long_words(spark: SparkSession, data_dir: str, k: int = 100,
                   longer_than: int = 3) -> DataFrame:
    """Top words longer than ``longer_than`` characters, from the stored table."""
    return _stored_count_report(spark, data_dir, k, longer_than)


def top_words_external_table(spark: SparkSession, text_dir: str, k: int = 100) -> DataFrame:
    """Top non-word-split words of text files exposed as an external table.

    ``text_dir`` holds the corpus as plain text files.  The table is only
    declared over them; dropping it at the end leaves the files untouched.
    """
    work = work_path(spark, "external_table")
    with scratch_database(spark, f"{work}/db") as db:
        external_text_table(spark, f"{db}.docs", text_dir)
        counts = W.word_counts(spark.table(f"{db}.docs"), "non_word")
        return materialize(W.top_words(counts, k), f"{work}/result")


def spelling_suggestions(spark: SparkSession, data_dir: str, ratio: int = 10) -> DataFrame:
    """Probable misspellings among words of four or more letters, whatever their case."""
    return W.spelling_suggestions(W.letter_word_counts(corpus(spark, data_dir).select("line")), ratio)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact word jobs.

_WS = "'[ \\t\\n\\x0B\\f\\r]+'"
_NW = "'[^A-Za-z0-9_]+'"

WORD_COUNTS_WHITESPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, {_WS})) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

WORD_COUNTS_NON_WORD_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, {_NW})) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

WORD_COUNTS_SPACE_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_WHITESPACE_SQL})
ORDER BY count DESC, word LIMIT 100
"""

TOP_WORDS_SPACE_SPLIT_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SPACE_SQL})
ORDER BY count DESC, word LIMIT 100
"""

TOP_WORDS_NON_WORD_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_NON_WORD_SQL})
ORDER BY count DESC, word LIMIT 100
"""

TOP_LONG_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_NON_WORD_SQL})
WHERE length(word) > 3
ORDER BY count DESC, word LIMIT 100
"""

SORTED_VOCABULARY_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank, word, count
FROM ({WORD_COUNTS_WHITESPACE_SQL})
"""

LINES_CONTAINING_SQL = """
SELECT line_id, source_file, line_no FROM corpus_lines WHERE contains(line, 'http')
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH counts AS (
  SELECT source_file, word, count(*)::BIGINT AS count
  FROM (SELECT source_file, unnest(regexp_split_to_array(line, {_WS})) AS word
        FROM corpus_lines WHERE line IS NOT NULL)
  WHERE word <> '' GROUP BY source_file, word
), ranked AS (
  SELECT source_file,
         row_number() OVER (PARTITION BY source_file ORDER BY count DESC, word)::BIGINT AS rank,
         word, count
  FROM counts
)
SELECT source_file, rank, word, count FROM ranked WHERE rank <= 10
"""

FILE_LINE_STATS_SQL = f"""
SELECT source_file,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL
                        AND NOT regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]'))::BIGINT AS blank_lines,
       coalesce(sum(length(line)), 0)::BIGINT AS chars,
       coalesce(sum(length(list_filter(regexp_split_to_array(line, {_WS}), lambda x: x <> ''))), 0)::BIGINT
         AS words
FROM corpus_lines GROUP BY source_file
"""

REPEATED_LINE_TEXTS_SQL = """
SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT source_file)::BIGINT AS files
FROM corpus_lines
WHERE line IS NOT NULL AND regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]')
GROUP BY line HAVING count(*) >= 2
"""

WORD_LOOKUP_SQL = f"""
SELECT w.word, coalesce(c.count, 0)::BIGINT AS count
FROM (VALUES ('the'), ('The'), ('of'), ('quot'), ('amp'), ('no_such_word')) AS w(word)
LEFT JOIN ({WORD_COUNTS_WHITESPACE_SQL}) c ON c.word = w.word
"""


def _empty_token_sql(name: str, split_expr: str) -> str:
    return f"""
SELECT '{name}' AS tokenizer, 'keep' AS mode,
       coalesce(sum(len(list_filter(p, lambda x: x = ''))), 0)::BIGINT AS empty_tokens
FROM (SELECT {split_expr} AS p FROM corpus_lines WHERE line IS NOT NULL)
UNION ALL
SELECT '{name}', 'drop_trailing',
       coalesce(sum(CASE WHEN len(p) = 1 THEN len(list_filter(p, lambda x: x = ''))
                    ELSE len(list_filter(p[1:last_filled], lambda x: x = '')) END), 0)::BIGINT
FROM (SELECT p, coalesce(list_max(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '')), 0)
                AS last_filled
      FROM (SELECT {split_expr} AS p FROM corpus_lines WHERE line IS NOT NULL))
"""


EMPTY_TOKEN_COUNTS_SQL = " UNION ALL ".join([
    _empty_token_sql("whitespace", f"regexp_split_to_array(line, {_WS})"),
    _empty_token_sql("non_word", f"regexp_split_to_array(line, {_NW})"),
    _empty_token_sql("space", "string_split(line, ' ')"),
])

TOP_WORD_PAIRS_SQL = f"""
WITH w AS (
  SELECT list_filter(regexp_split_to_array(line, {_WS}), lambda x: x <> '') AS ws
  FROM corpus_lines WHERE line IS NOT NULL
), p AS (
  SELECT unnest(list_zip(ws[1:len(ws) - 1], ws[2:len(ws)])) AS pair FROM w WHERE len(ws) >= 2
)
SELECT pair[1] AS first, pair[2] AS second, count(*)::BIGINT AS count
FROM p GROUP BY 1, 2 ORDER BY count DESC, first, second LIMIT 100
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS (SELECT source_file, word, count(*) AS count
                FROM (SELECT source_file, unnest(regexp_split_to_array(line, {_WS})) AS word FROM corpus_lines WHERE line IS NOT NULL)
                WHERE word <> '' GROUP BY source_file, word),
     spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
     scored AS (SELECT *, count * ln((SELECT count(DISTINCT source_file) FROM counts) / files) AS score FROM counts JOIN spread USING (word)),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY round(score, 6) DESC, word) AS rank
                FROM scored WHERE files < (SELECT count(DISTINCT source_file) FROM counts))
SELECT source_file, rank, word, count, files, score FROM ranked WHERE rank <= 10
"""

SPELLING_SUGGESTIONS_SQL = f"""
WITH counts AS (SELECT lower(word) AS word, count(*) AS count
                FROM (SELECT unnest(regexp_split_to_array(line, {_NW})) AS word FROM corpus_lines WHERE line IS NOT NULL)
                WHERE regexp_full_match(word, '[A-Za-z]{{4,}}') GROUP BY 1)
SELECT a.word, a.count, arg_min(b.word, (-b.count, b.word)) AS suggestion, max(b.count) AS suggestion_count
FROM counts a JOIN counts b ON b.count >= 10 * a.count AND abs(length(a.word) - length(b.word)) <= 1 AND damerau_levenshtein(a.word, b.word) = 1
GROUP BY a.word, a.count
"""
