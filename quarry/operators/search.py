"""A stored word index over texts, and ranked answers from it.

The index is three tables in one folder: ``postings`` (word, page, occurrences),
sorted by word so that a search reads little more than the postings of its own
words; ``pages`` with titles and lengths; and ``totals``, one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.operators.ranking import top_k_per_group
from quarry.sources.sinks import materialize

#: How fast repeats of a word count less, and how much longer texts need more of them.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_search_index(texts: DataFrame, folder: str) -> None:
    """Index ``page_id, title, text`` rows (one per page, text not null) in ``folder``.

    Words are runs of ASCII letters, digits and underscores; case doesn't matter.
    """
    # Lower-casing single words changes ASCII letters only.
    words = F.transform(split_words("text", "non_word"), F.lower)
    # Written once, since pages and postings both need the words.
    read = materialize(texts.select("page_id", "title", words.alias("words")), f"{folder}/words")
    pages = materialize(read.select("page_id", "title", F.size("words").cast("bigint").alias("length")), f"{folder}/pages")
    pages.agg(F.count(F.lit(1)).alias("pages"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{folder}/totals")
    postings = (read.select("page_id", F.size("words").cast("bigint").alias("length"), F.explode("words").alias("word"))
                .groupBy("word", "page_id").agg(F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length")))
    # Ranges of word and page: a word found everywhere is spread over several files.
    (postings.repartitionByRange("word", "page_id").sortWithinPartitions("word", "page_id")
     .write.mode("overwrite").parquet(f"{folder}/postings"))


def query_words(query: str) -> list[str]:
    """The distinct words of a query, as the index holds them."""
    return sorted({word.lower() for word in re.findall("[A-Za-z0-9_]+", query)})


def read_postings(spark: SparkSession, folder: str, words: Iterable[str]) -> DataFrame:
    """The postings of ``words``; statistics let the scan skip most others."""
    return spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(sorted(set(words))))


def search_pages(spark: SparkSession, folder: str, queries: Iterable[str], k: int = 10) -> DataFrame:
    """The ``k`` pages that match each query best: ``query, rank, page_id, title, score``.

    A page needs one of the query's words.  Rare words score higher, repeats in a
    page add ever less, and pages longer than the mean need more of them.
    """
    asked = [(query, word) for query in dict.fromkeys(queries) for word in query_words(query)]
    wanted = spark.createDataFrame(asked, "query string, word string")
    postings = read_postings(spark, folder, [word for _, word in asked])
    # One row for each word asked for, and a single row of totals.
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weighed = (wanted.join(holders, "word").crossJoin(F.broadcast(spark.read.parquet(f"{folder}/totals")))
               .select("query", "word", "mean_length",
                       F.ln(1 + (F.col("pages") - F.col("holders") + 0.5) / (F.col("holders") + 0.5)).alias("weight")))
    f, length = F.col("occurrences"), F.col("length") / F.col("mean_length")
    part = F.col("weight") * (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length))
    scores = postings.join(F.broadcast(weighed), "word").groupBy("query", "page_id").agg(F.sum(part).alias("score"))
    best = top_k_per_group(scores, ["query"], k, [F.desc(F.round("score", 6)), F.asc("page_id")])
    titles = spark.read.parquet(f"{folder}/pages").select("page_id", "title")
    # At most k rows for each query.
    return titles.join(F.broadcast(best), "page_id").select("query", "rank", "page_id", "title", "score")
