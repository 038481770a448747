"""Word-frequency operators over a DataFrame of text lines.

Counting is ``explode(split) -> groupBy(word).count()``: Spark aggregates each
partition's words before the shuffle, so a handful of very frequent words
(``the``) is reduced to one row per partition instead of skewing one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    TOKENIZERS, contains_literal, empty_pieces, is_blank, split_words, word_count,
)
from quarry.operators.ranking import rank_all, top_k, top_k_per_group
from quarry.sources.sinks import materialize

def word_order() -> list:
    """Count descending, then word ascending by code point."""
    return [F.desc("count"), F.asc("word")]


def tokenize(lines: DataFrame, tokenizer: str = "whitespace", line_col: str = "line",
             keep: Iterable[str] = (), empty: str = "drop") -> DataFrame:
    """One ``word`` row per word occurrence; null lines give none.

    ``empty`` chooses how empty pieces count (see ``split_words``).
    """
    return lines.select(*keep, F.explode(split_words(line_col, tokenizer, empty)).alias("word"))


def word_counts(lines: DataFrame, tokenizer: str = "whitespace",
                line_col: str = "line", empty: str = "drop") -> DataFrame:
    """Exact ``word, count`` over all lines, one row per distinct word."""
    return (tokenize(lines, tokenizer, line_col, empty=empty)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, count descending then word ascending."""
    return top_k(counts, k, word_order()).select("word", "count")


def top_long_words(counts: DataFrame, k: int = 100, longer_than: int = 3) -> DataFrame:
    """Top words among those longer than ``longer_than`` characters."""
    return top_words(counts.where(F.length("word") > longer_than), k)


def sorted_vocabulary(counts: DataFrame, work_dir: str) -> DataFrame:
    """Every word with its 1-based rank by count descending, word ascending."""
    ranked = rank_all(counts, word_order(), work_dir)
    return ranked.select("rank", "word", "count").orderBy("rank")


def top_words_per_file(lines: DataFrame, k: int = 10, tokenizer: str = "whitespace",
                       file_col: str = "source_file") -> DataFrame:
    """The ``k`` most frequent words of every file, with their rank.

    Every task keeps only its own top ``k`` of a file before the ranking
    shuffle, so one huge file does not burden the task that ranks it.
    """
    counts = (tokenize(lines, tokenizer, keep=[file_col])
              .groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count")))
    top = top_k_per_group(counts, [file_col], k, word_order())
    return top.select(file_col, "rank", "word", "count")


def distinctive_words(words: DataFrame, work_dir: str, k: int = 10, file_col: str = "source_file") -> DataFrame:
    """The ``k`` words most characteristic of every file: ``rank, word, count, files, score``.

    ``words`` has a row for each ``word`` of a file.  A word scores by how often
    the file has it and how few files do; words of all files score nothing and
    are left out.  Counts per file are stored once, as three steps read them.
    """
    counts = materialize(words.groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count")), f"{work_dir}/counts")
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.select(F.count_distinct(file_col).alias("total"))
    scored = (counts.join(files, "word").crossJoin(F.broadcast(total))  # a single row
              .where(F.col("files") < F.col("total"))
              .withColumn("score", F.col("count") * F.ln(F.col("total") / F.col("files"))))
    top = top_k_per_group(scored, [file_col], k, [F.desc(F.round("score", 6)), F.asc("word")])
    return top.select(file_col, "rank", "word", "count", "files", "score")


def file_line_stats(lines: DataFrame, file_col: str = "source_file",
                    line_col: str = "line") -> DataFrame:
    """Per file: lines, null lines, blank lines, characters and words."""
    line = F.col(line_col)
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line.isNull()).alias("null_lines"),
        F.count_if(line.isNotNull() & is_blank(line)).alias("blank_lines"),
        F.coalesce(F.sum(F.length(line)), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum(word_count(line)), F.lit(0)).cast("bigint").alias("words"),
    )


def repeated_line_texts(lines: DataFrame, min_rows: int = 2, file_col: str = "source_file",
                        line_col: str = "line") -> DataFrame:
    """Non-blank line texts found on at least ``min_rows`` rows.

    Grouped first by (line, file) so repeats inside a file collapse before
    the second shuffle; boilerplate repeated everywhere stays cheap.
    """
    line = F.col(line_col)
    per_file = (lines.where(line.isNotNull() & ~is_blank(line))
                .groupBy(line_col, file_col).agg(F.count(F.lit(1)).alias("_n")))
    return (per_file.groupBy(line_col)
            .agg(F.sum("_n").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("files"))
            .where(F.col("occurrences") >= min_rows)
            .select(F.col(line_col).alias("line"), "occurrences", "files"))


def lines_containing(lines: DataFrame, needle: str = "http", line_col: str = "line",
                     keep: Iterable[str] = ("line_id", "source_file", "line_no")) -> DataFrame:
    """Rows whose line contains ``needle`` literally (case-sensitive)."""
    return lines.where(contains_literal(line_col, needle)).select(*keep)


EMPTY_TOKEN_MODES = ("keep", "drop_trailing")


def empty_token_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Empty tokens each tokenizer counts as words under each splitting rule.

    One pass over the lines computes all six sums; the result is unpivoted
    into ``tokenizer, mode, empty_tokens`` rows.
    """
    line = F.col(line_col)
    combos = [(t, m) for t in TOKENIZERS for m in EMPTY_TOKEN_MODES]
    sums = lines.where(line.isNotNull()).agg(*[
        F.coalesce(F.sum(empty_pieces(line, t, m)), F.lit(0)).cast("bigint").alias(f"{t}__{m}")
        for t, m in combos])
    rows = F.array(*[F.struct(F.lit(t).alias("tokenizer"), F.lit(m).alias("mode"),
                              F.col(f"{t}__{m}").alias("empty_tokens")) for t, m in combos])
    return sums.select(F.inline(rows))


def word_lookup(stored_counts: DataFrame, words: Iterable[str]) -> DataFrame:
    """Exact counts of the requested words (0 when absent), one row each.

    The ``isin`` filter is pushed into the stored counts scan, so what it finds
    has at most one row for each requested word and is the broadcast side.
    """
    wanted = sorted(set(words))
    spark = stored_counts.sparkSession
    requested = spark.createDataFrame([(w,) for w in wanted], "word string")
    found = stored_counts.where(F.col("word").isin(wanted)).select("word", "count")
    return (requested.join(F.broadcast(found), "word", "left")
            .select("word", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def approx_vocabulary_size(lines: DataFrame, tokenizer: str = "whitespace",
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return (tokenize(lines, tokenizer)
            .agg(F.approx_count_distinct("word", rsd).cast("double")
                 .alias("approx_distinct_words")))


def approx_top_words(lines: DataFrame, k: int = 100, epsilon: float = 0.001,
                     tokenizer: str = "whitespace") -> DataFrame:
    """Approximate top-k words whose counts are off by at most ``epsilon * N``.

    A frequent-items sketch per partition, merged into one: only the sketches
    are shuffled, not the vocabulary.  The error of a sketch that tracks ``m``
    items stays below ``3 N / m``, so ``10 / epsilon`` items are enough.
    """
    tracked = max(k, math.ceil(10 / epsilon))
    top = tokenize(lines, tokenizer).agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return (top.select(F.inline("top").alias("word", "est_count"))
            .orderBy(F.desc("est_count"), F.asc("word")))


def word_pair_counts(lines: DataFrame, tokenizer: str = "whitespace",
                     line_col: str = "line") -> DataFrame:
    """``first, second, count`` for every pair of adjacent words in a line.

    Pairs never span two lines.  Built with array functions per line, then
    counted like single words, with map-side partial aggregation.
    """
    words = split_words(line_col, tokenizer)
    pairs = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                         F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))))
    exploded = lines.select(F.explode(pairs).alias("p"))
    return (exploded.select(F.col("p").getField("0").alias("first"),
                            F.col("p").getField("1").alias("second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")))


def top_word_pairs(pair_counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent adjacent pairs: count descending, then first
    and second word ascending."""
    return top_k(pair_counts, k, [F.desc("count"), F.asc("first"), F.asc("second")])


WORD_LINE_STYLES = {"space": " ", "colon": " : ", "equals": "="}


def format_word_lines(counts: DataFrame, style: str = "space") -> DataFrame:
    """Counts as printable ``value`` lines: ``word n``, ``word : n`` or ``word=n``."""
    sep = WORD_LINE_STYLES[style]
    return counts.select(F.concat_ws(sep, "word", F.col("count").cast("string")).alias("value"))


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select("word", F.col("count").cast("bigint").alias("count"))


__all__ = [
    "approx_top_words", "approx_vocabulary_size", "empty_token_counts",
    "file_line_stats", "lines_containing", "read_counts", "repeated_line_texts",
    "sorted_vocabulary", "tokenize", "top_long_words", "top_words", "top_words_per_file",
    "word_counts", "word_lookup",
]


def letter_word_counts(lines: DataFrame, longer_than: int = 3) -> DataFrame:
    """``word, count`` of the words made of ASCII letters alone, in lower case."""
    words = tokenize(lines, "non_word").select(F.lower("word").alias("word"))
    return (words.where(F.col("word").rlike(r"^[a-z]+\z") & (F.length("word") > longer_than))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def spelling_suggestions(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Probable misspellings, each with the far more frequent word one edit away.

    ``counts`` holds ``word, count``.  An edit inserts, removes or replaces one
    character or swaps two neighbours.  A suggestion occurs at least ``ratio``
    (above 1) times as often; the most frequent one counts, then the
    alphabetically first.  Columns: ``word, count, suggestion, suggestion_count``.

    Words meet under keys that spell out one edit (``w?rd`` for a replaced letter),
    so all words under a key are one edit apart and only its most frequent one
    matters: no pairs are listed.  A key has few words, at most as many as letters
    fit its gap.  The keys of a word take the square of its length.
    """
    word, size = F.col("word"), F.length("word")
    before, after = (lambda i: F.substring(word, F.lit(1), i - 1)), (lambda i: F.substring(word, i, size))
    key = lambda text, asks, offers: F.struct(text.alias("key"), F.lit(asks).alias("asks"), F.lit(offers).alias("offers"))
    places, pairs = F.sequence(F.lit(1), size), F.slice(F.sequence(F.lit(1), size), F.lit(1), size - 1)
    letter = lambda i: F.substring(word, i, F.lit(1))
    keys = F.concat(
        F.transform(places, lambda i: key(F.concat(before(i), F.lit("?"), after(i + 1)), True, True)),
        F.transform(pairs, lambda i: key(F.concat(before(i), F.lit("<"), F.least(letter(i), letter(i + 1)),
                                                  F.greatest(letter(i), letter(i + 1)), F.lit(">"), after(i + 2)), True, True)),
        # A word asks for longer ones under "+" and offers itself to them under "-".
        F.array(key(F.concat(F.lit("+"), word), True, False), key(F.concat(F.lit("-"), word), False, True)),
        F.transform(places, lambda i: key(F.concat(F.lit("+"), before(i), after(i + 1)), False, True)),
        F.transform(places, lambda i: key(F.concat(F.lit("-"), before(i), after(i + 1)), True, False)))
    # Words too rare to be anyone's suggestion offer nothing.
    meeting = (counts.where(size > 0).select("word", "count", F.explode(keys).alias("k")).select("word", "count", "k.*")
               .where(F.col("asks") | (F.col("count") >= ratio)))
    offer = F.when(F.col("offers") & (F.col("count") >= ratio), F.struct((-F.col("count")).alias("rank"), F.col("word").alias("word")))
    best = F.min(offer).over(Window.partitionBy("key"))
    return (meeting.select("word", "count", "asks", best.alias("best"))
            .where(F.col("asks") & (F.col("count") * ratio <= -F.col("best.rank")))
            .groupBy("word", "count").agg(F.min("best").alias("best"))
            .select("word", "count", F.col("best.word").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_count")))
