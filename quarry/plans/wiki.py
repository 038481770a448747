"""Wiki revision jobs over the nested ``wiki_pages`` table.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``wiki_pages.parquet``.
Jobs with an export write under the shared work folder unless an
``export_path`` is given.  ``*_SQL`` constants give the same results in
DuckDB SQL over a view named ``wiki_pages`` for independent checking.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import wiki as WK
from quarry.session import work_path
from quarry.sources.sinks import (
    materialize, report_count, write_csv, write_csv_single,
)
from quarry.sources.tables import table_path
from quarry.sources.xml import page_schema

log = logging.getLogger("quarry")


# Revision fields each kind of job reads; the scan skips all others.
CONTRIBUTOR_FIELDS = ("id", "timestamp", "contributor.id", "contributor.username", "minor")
LATEST_FIELDS = ("id", "timestamp", "contributor.id", "minor")
LINK_FIELDS = LATEST_FIELDS + ("text",)


def pages(spark: SparkSession, data_dir: str, revision_fields=None) -> DataFrame:
    """The stored pages, reading only ``revision_fields`` of each revision."""
    return (spark.read.schema(page_schema(revision_fields))
            .parquet(table_path(data_dir, "wiki_pages")))


def revisions(spark: SparkSession, data_dir: str, revision_fields=None) -> DataFrame:
    return WK.flatten_revisions(pages(spark, data_dir, revision_fields))


def flatten_revisions(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store one typed row per revision as a Parquet table and return it."""
    path = table_path or work_path(spark, "flat_revisions")
    return materialize(revisions(spark, data_dir).select(*WK.FLAT_COLUMNS), path)


def count_minor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of revisions carrying the minor-edit marker (no title row)."""
    return WK.minor_revision_count(pages(spark, data_dir, ("minor",)))


def revision_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``http`` occurrences in every revision's text (null for no text)."""
    return WK.with_link_count(revisions(spark, data_dir, ("id", "text"))).select(
        "page_id", "revision_id", "link_count")


def latest_revision_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every page."""
    return WK.latest_revisions(pages(spark, data_dir, LATEST_FIELDS)).select(
        "page_id", "title", "revision_id", "revision_ts", "contributor_id", "is_minor")


def pages_with_few_links(spark: SparkSession, data_dir: str, max_links: int = 5,
                         export_path: str | None = None) -> DataFrame:
    """Pages whose latest text has at most ``max_links`` links.

    The rows are stored once, exported as a single CSV file with a header,
    and counted; the stored rows are returned.
    """
    work = work_path(spark, "pages_with_few_links")
    found = materialize(
        WK.pages_with_few_links(WK.latest_revisions(pages(spark, data_dir, LINK_FIELDS)),
                                max_links),
        f"{work}/rows")
    write_csv_single(found, export_path or f"{work}/csv", "page_id")
    report_count(found, "pages with at most %d links" % max_links)
    return found


def link_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per link count of their latest revision."""
    return WK.link_count_histogram(WK.latest_revisions(pages(spark, data_dir, LINK_FIELDS)))


def repeat_contributors(spark: SparkSession, data_dir: str, min_revisions: int = 2) -> DataFrame:
    """Contributors with at least ``min_revisions`` revisions."""
    return WK.repeat_contributors(revisions(spark, data_dir, ("contributor.id",)), min_revisions)


def repeat_contributor_revisions(spark: SparkSession, data_dir: str, min_revisions: int = 2,
                                 export_path: str | None = None) -> DataFrame:
    """All revisions of repeat contributors, newest first per contributor,
    duplicates kept, exported as one CSV file in that order."""
    return _export_repeat_revisions(spark, revisions(spark, data_dir, CONTRIBUTOR_FIELDS),
                                    min_revisions,
                                    export_path, "repeat_contributor_revisions")


def _export_repeat_revisions(spark: SparkSession, revs: DataFrame, min_revisions: int,
                             export_path: str | None, name: str) -> DataFrame:
    work = work_path(spark, name)
    # Read (or parse) the source once: the counts and the rows both come from here.
    narrow = materialize(
        WK.registered(revs).select("contributor_id", "revision_id", "username", "revision_ts"),
        f"{work}/revisions")
    stored = materialize(WK.revisions_of_repeat_contributors(narrow, min_revisions), f"{work}/rows")
    ordered = stored.orderBy(*WK.contributor_history_order())
    write_csv_single(stored, export_path or f"{work}/csv", *WK.contributor_history_order(),
                     columns=["contributor_id", "revision_id", "username"])
    return ordered.select("contributor_id", "revision_id", "username")


def repeat_contributor_timeline(spark: SparkSession, data_dir: str, min_revisions: int = 2,
                                export_path: str | None = None) -> DataFrame:
    """Distinct (contributor, revision, time) of repeat contributors.

    Contributors qualify on their revision count before duplicates are
    removed.  Exported as multi-part CSV with headers and counted.
    """
    work = work_path(spark, "repeat_contributor_timeline")
    rows = WK.repeat_contributor_timeline(
        revisions(spark, data_dir, ("id", "timestamp", "contributor.id")), work, min_revisions)
    ordered = materialize(rows, f"{work}/rows").orderBy(*WK.contributor_history_order())
    write_csv(ordered, export_path or f"{work}/csv")
    report_count(ordered, "repeat contributor timeline rows")
    return ordered


def contributor_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions, minor revisions and first/last edit per contributor."""
    return WK.contributor_revision_counts(revisions(spark, data_dir, CONTRIBUTOR_FIELDS))


def top_contributors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k registered contributors with the most revisions, ranked."""
    from pyspark.sql import functions as F

    from quarry.operators.ranking import top_k_ranked
    counts = WK.contributor_counts(revisions(spark, data_dir, ("contributor.id",)))
    top = top_k_ranked(counts, k, [F.desc("n_revisions"), F.asc("contributor_id")])
    return top.select("rank", "contributor_id", "n_revisions")


def anonymous_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymous revisions per editing address."""
    return WK.anonymous_edit_counts(pages(spark, data_dir, ("contributor.id", "contributor.ip")))


def unparsable_revision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions whose timestamp is missing or unreadable, for quarantine."""
    return WK.unparsable_revision_times(revisions(spark, data_dir, ("id", "timestamp")))


def newest_revisions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most recent distinct revisions across all pages."""
    return WK.newest_revisions(revisions(spark, data_dir, ("id", "timestamp")), k)


def revisions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions and minor revisions per UTC calendar month."""
    return WK.revisions_per_month(revisions(spark, data_dir, ("timestamp", "minor")))


def contributor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editing sessions (revisions at most an hour apart) per contributor."""
    return WK.contributor_sessions(
        revisions(spark, data_dir, ("id", "timestamp", "contributor.id")),
        work_dir=work_path(spark, "contributor_sessions"))


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and distinct linking pages per host in all revision texts."""
    return WK.link_hosts(revisions(spark, data_dir, ("id", "text")))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the contributors who began in one month, how many edited in each later one."""
    return WK.editor_retention(revisions(spark, data_dir, ("id", "timestamp", "contributor.id")))


def page_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of the stored page table that restore an earlier text."""
    fields = ("id", "timestamp", "contributor.id", "text")
    stored = spark.read.schema(page_schema(fields)).parquet(table_path(data_dir, "wiki_stored_pages"))
    return WK.page_reverts(WK.page_histories(stored))


def text_authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every stored page's current text, by the contributor who first wrote them."""
    fields = ("id", "timestamp", "contributor.id", "text")
    stored = spark.read.schema(page_schema(fields)).parquet(table_path(data_dir, "wiki_stored_pages"))
    return WK.text_authorship(stored)


def edit_undo_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of being undone for every revision of the stored pages, learnt from those that were."""
    fields = ("id", "timestamp", "contributor.id", "minor", "text")
    stored = spark.read.schema(page_schema(fields)).parquet(table_path(data_dir, "wiki_stored_pages"))
    return WK.edit_undo_risk(materialize(WK.undone_edits(stored), work_path(spark, "undone_edits")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

_TS = ("CASE WHEN regexp_full_match(r.timestamp, "
       "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
       "THEN try_strptime(r.timestamp, '%Y-%m-%dT%H:%M:%SZ') END")

_REVS = f"""
SELECT id AS page_id, title, r.id AS revision_id, {_TS} AS revision_ts,
       r.timestamp AS raw_timestamp, r.contributor.id AS contributor_id,
       r.contributor.username AS username, r.contributor.ip AS ip,
       r.minor IS NOT NULL AS is_minor, nullif(r.text, '') AS text
FROM (SELECT id, title, unnest(revision) AS r FROM wiki_pages)
"""

_LINKS = "((length(text) - length(replace(text, 'http', ''))) // 4)::BIGINT"

_LATEST = f"""
SELECT page_id, title, revision_id, revision_ts, contributor_id, is_minor, text FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id
         ORDER BY revision_ts DESC NULLS LAST, revision_id DESC) AS rn
  FROM ({_REVS})) WHERE rn = 1
"""

FLATTEN_REVISIONS_SQL = f"""
SELECT page_id, title, revision_id, revision_ts, contributor_id, username, ip, is_minor, text
FROM ({_REVS})
"""

COUNT_MINOR_REVISIONS_SQL = f"SELECT count(*) FILTER (WHERE is_minor)::BIGINT AS n FROM ({_REVS})"

REVISION_LINK_COUNTS_SQL = f"SELECT page_id, revision_id, {_LINKS} AS link_count FROM ({_REVS})"

LATEST_REVISION_PER_PAGE_SQL = f"""
SELECT page_id, title, revision_id, revision_ts, contributor_id, is_minor FROM ({_LATEST})
"""

PAGES_WITH_FEW_LINKS_SQL = f"""
SELECT page_id, title, {_LINKS} AS link_count FROM ({_LATEST})
WHERE text IS NOT NULL AND {_LINKS} <= 5
"""

LINK_COUNT_HISTOGRAM_SQL = f"""
SELECT {_LINKS} AS link_count, count(*)::BIGINT AS pages FROM ({_LATEST})
WHERE text IS NOT NULL GROUP BY 1
"""

REPEAT_CONTRIBUTORS_SQL = f"""
SELECT contributor_id, count(*)::BIGINT AS n_revisions FROM ({_REVS})
WHERE contributor_id IS NOT NULL GROUP BY contributor_id HAVING count(*) >= 2
"""

REPEAT_CONTRIBUTOR_REVISIONS_SQL = f"""
SELECT contributor_id, revision_id, username FROM ({_REVS})
WHERE contributor_id IN (SELECT contributor_id FROM ({REPEAT_CONTRIBUTORS_SQL}))
ORDER BY contributor_id, revision_ts DESC NULLS LAST, revision_id DESC
"""

REPEAT_CONTRIBUTOR_TIMELINE_SQL = f"""
SELECT DISTINCT contributor_id, revision_id, revision_ts FROM ({_REVS})
WHERE contributor_id IN (SELECT contributor_id FROM ({REPEAT_CONTRIBUTORS_SQL}))
ORDER BY contributor_id, revision_ts DESC NULLS LAST, revision_id DESC
"""

CONTRIBUTOR_REVISION_COUNTS_SQL = f"""
SELECT contributor_id, count(*)::BIGINT AS n_revisions,
       count(*) FILTER (WHERE is_minor)::BIGINT AS n_minor,
       min(revision_ts) AS first_ts, max(revision_ts) AS last_ts
FROM ({_REVS}) WHERE contributor_id IS NOT NULL GROUP BY contributor_id
"""

TOP_CONTRIBUTORS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, contributor_id)::BIGINT AS rank,
       contributor_id, n AS n_revisions
FROM (SELECT contributor_id, count(*)::BIGINT AS n FROM ({_REVS})
      WHERE contributor_id IS NOT NULL GROUP BY contributor_id)
ORDER BY n DESC, contributor_id LIMIT 10
"""

ANONYMOUS_EDIT_COUNTS_SQL = """
SELECT r.contributor.ip AS ip, count(*)::BIGINT AS n_revisions
FROM (SELECT unnest(revision) AS r FROM wiki_pages)
WHERE r.contributor IS NOT NULL AND r.contributor.id IS NULL AND r.contributor.ip IS NOT NULL
GROUP BY 1
"""

UNPARSABLE_REVISION_TIMES_SQL = f"""
SELECT page_id, revision_id, raw_timestamp FROM ({_REVS}) WHERE revision_ts IS NULL
"""

NEWEST_REVISIONS_SQL = f"""
SELECT DISTINCT page_id, revision_id, revision_ts FROM ({_REVS})
WHERE revision_ts IS NOT NULL
ORDER BY revision_ts DESC, revision_id DESC, page_id DESC LIMIT 100
"""

REVISIONS_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', revision_ts) AS DATE) AS month,
       count(*)::BIGINT AS revisions,
       count(*) FILTER (WHERE is_minor)::BIGINT AS minor_revisions
FROM ({_REVS}) WHERE revision_ts IS NOT NULL GROUP BY 1
"""

LINK_HOSTS_SQL = f"""
SELECT host, count(*)::BIGINT AS links, count(DISTINCT page_id)::BIGINT AS pages
FROM (SELECT page_id, lower(unnest(regexp_extract_all(text, 'https?://([A-Za-z0-9.-]+)', 1))) AS host
      FROM ({_REVS}) WHERE text IS NOT NULL)
GROUP BY host
"""

CONTRIBUTOR_SESSIONS_SQL = f"""
WITH r AS (
  SELECT contributor_id, revision_ts FROM ({_REVS})
  WHERE contributor_id IS NOT NULL AND revision_ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(revision_ts) OVER w IS NULL
                   OR epoch_us(revision_ts) - epoch_us(lag(revision_ts) OVER w) > 3600000000
                 THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY contributor_id ORDER BY revision_ts)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY contributor_id ORDER BY revision_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT contributor_id, min(revision_ts) AS session_start, max(revision_ts) AS session_end,
       count(*)::BIGINT AS revisions
FROM s GROUP BY contributor_id, session
"""

EDITOR_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT contributor_id AS c, date_trunc('month', revision_ts)::DATE AS month
                FROM ({_REVS}) WHERE contributor_id IS NOT NULL AND revision_ts IS NOT NULL),
     begun AS (SELECT c, min(month) AS cohort_month FROM active GROUP BY c),
     size AS (SELECT cohort_month, count(*) AS cohort_size FROM begun GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::BIGINT AS months_since, count(*) AS active_editors, any_value(cohort_size) AS cohort_size
FROM active JOIN begun USING (c) JOIN size USING (cohort_month) GROUP BY cohort_month, month
"""

# The stored pages' revisions, numbered in order of time, id and position.
_PLACED = f"""
WITH page AS (SELECT id, any_value(revision) AS revision FROM wiki_stored_pages GROUP BY id),
     listed AS (SELECT id AS page_id, unnest(revision) AS r, generate_subscripts(revision, 1) AS position FROM page),
     dated AS (SELECT page_id, r.id AS revision_id, {_TS} AS revision_ts, r.contributor.id AS contributor_id, r.text AS text, position FROM listed),
     placed AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY revision_ts, revision_id, position) AS place
                FROM dated WHERE revision_id IS NOT NULL AND revision_ts IS NOT NULL)
"""

PAGE_REVERTS_SQL = f"""{_PLACED},
     compared AS (SELECT *, lag(revision_id) OVER same_text AS restored_revision_id, (place - lag(place) OVER same_text) - 1 AS undone_revisions
                  FROM placed WHERE text <> '' WINDOW same_text AS (PARTITION BY page_id, text ORDER BY place))
SELECT page_id, revision_id, revision_ts, contributor_id, restored_revision_id, undone_revisions FROM compared WHERE undone_revisions > 0
"""

TEXT_AUTHORSHIP_SQL = f"""{_PLACED},
     line AS (SELECT page_id, place, contributor_id, unnest(string_split(text, chr(10))) AS line FROM placed),
     newest AS (SELECT page_id, max(place) AS place FROM placed GROUP BY page_id),
     present AS (SELECT page_id, line FROM line JOIN newest USING (page_id, place) WHERE regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]')),
     author AS (SELECT page_id, line, arg_min({{'id': contributor_id}}, place).id AS contributor_id FROM line GROUP BY page_id, line)
SELECT page_id, contributor_id, count(*) AS lines, sum(length(line))::BIGINT AS chars
FROM present JOIN author USING (page_id, line) GROUP BY page_id, contributor_id
"""

UNDONE_EDITS_SQL = f"""{_PLACED},
     restored AS (SELECT page_id, place, lag(place) OVER (PARTITION BY page_id, text ORDER BY place) AS source FROM placed WHERE text <> '')
SELECT page_id, revision_id, EXISTS (SELECT 1 FROM restored r WHERE r.page_id = p.page_id AND r.source < p.place AND p.place < r.place) AS was_undone
FROM placed p
"""
