"""Search jobs: index the wiki's pages by word and answer requests from the index."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.search import search_pages, write_search_index
from quarry.operators.wiki import latest_texts
from quarry.plans.wiki import _LATEST, pages
from quarry.session import work_path

#: Requests that are answered unless others are given.
SAMPLE_QUERIES = ("archive source", "first who", "quot", "no_such_word")


def index_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Index the latest text of every page; returns the folder of the index."""
    folder = folder or work_path(spark, "page_index")
    write_search_index(latest_texts(pages(spark, data_dir, ("id", "timestamp", "text"))), folder)
    return folder


def page_search(spark: SparkSession, data_dir: str, queries: Iterable[str] = SAMPLE_QUERIES, k: int = 10,
                index: str | None = None) -> DataFrame:
    """The ``k`` best pages for each of ``queries``, from a stored ``index``.

    Without an index the pages are indexed first.
    """
    return search_pages(spark, index or index_pages(spark, data_dir), queries, k)


_QUERIES = ", ".join(f"('{query}')" for query in SAMPLE_QUERIES)

PAGE_SEARCH_SQL = f"""
WITH page AS (SELECT page_id, title, regexp_extract_all(text, '[A-Za-z0-9_]+') AS words
              FROM ({_LATEST}) WHERE text IS NOT NULL),
     totals AS (SELECT count(*) AS pages, avg(len(words)) AS mean_length FROM page),
     posting AS (SELECT page_id, lower(word) AS word, count(*) AS f, any_value(length) AS length
                 FROM (SELECT page_id, len(words) AS length, unnest(words) AS word FROM page) GROUP BY ALL),
     holders AS (SELECT word, count(*) AS n FROM posting GROUP BY word),
     asked AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word FROM (VALUES {_QUERIES}) AS q(query)),
     scored AS (SELECT query, page_id, sum(ln(1 + (pages - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
                FROM asked JOIN holders USING (word) JOIN posting USING (word), totals GROUP BY query, page_id),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, page_id) AS rank FROM scored)
SELECT query, rank, page_id, title, score FROM ranked JOIN page USING (page_id) WHERE rank <= 10
"""
