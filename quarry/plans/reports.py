"""Reports written in SQL: a script of queries, each over the results of those before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.wiki import _REVS
from quarry.session import work_path
from quarry.sources.sinks import materialize, preview
from quarry.sources.tables import read_table, sql_over_views

#: Yearly activity of a wiki. Texts are read, but only what is counted is stored.
YEARLY_ACTIVITY = (
    ("edits", """
        SELECT CAST(substr(r.timestamp, 1, 4) AS BIGINT) AS year, r.minor IS NOT NULL AS minor, r.contributor.id AS contributor,
               coalesce(r.text <> '' AND length(r.text) - length(replace(r.text, 'http', '')) <= 5 * length('http'), false) AS few_links
        FROM (SELECT explode(revision) AS r FROM (SELECT any_value(revision) AS revision FROM wiki_pages GROUP BY id))
        WHERE r.timestamp RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\\z'
          AND try_to_timestamp(r.timestamp, "yyyy-MM-dd'T'HH:mm:ssX") IS NOT NULL"""),
    ("editors", """
        SELECT year, contributor, count(*) AS edits FROM edits WHERE contributor IS NOT NULL GROUP BY year, contributor"""),
    ("communities", """
        SELECT year, count(*) AS contributors, count_if(edits >= 2) AS repeat_contributors FROM editors GROUP BY year"""),
    ("activity", """
        SELECT year, revisions, minor_revisions, few_link_revisions, coalesce(contributors, 0) AS contributors,
               coalesce(repeat_contributors, 0) AS repeat_contributors
        FROM (SELECT year, count(*) AS revisions, count_if(minor) AS minor_revisions, count_if(few_links) AS few_link_revisions
              FROM edits GROUP BY year) LEFT JOIN communities USING (year)
        ORDER BY year"""),
)


def run_sql_script(spark: SparkSession, script: Sequence[tuple[str, str]], preview_rows: int = 20, **tables: DataFrame) -> DataFrame:
    """Run named SQL queries in order and return the last one's rows.

    A query sees ``tables`` and all results before it under their names, which stay
    available as temporary views.  Earlier results are stored, so that what
    several queries use is computed once.  At most ``preview_rows`` rows of each
    result are printed.
    """
    if not script:
        raise ValueError("a script needs at least one query")
    views, work = dict(tables), work_path(spark, "sql_script")
    for i, (name, sql) in enumerate(script):
        result = sql_over_views(spark, sql, **views)
        if i < len(script) - 1:
            # Parquet has no type for a column of nulls only.
            typed = [F.lit(None).cast("string").alias(f.name) if isinstance(f.dataType, T.NullType) else F.col(f"`{f.name}`") for f in result.schema]
            result = views[name] = materialize(result.select(typed), f"{work}/{i}")
        print(f"-------- {name} --------")
        preview(result, preview_rows)
    result.createOrReplaceTempView(name)
    return result


def sql_report(spark: SparkSession, data_dir: str, script: Sequence[tuple[str, str]] = YEARLY_ACTIVITY) -> DataFrame:
    """Run a script over the wiki's pages, by default a report of each year's activity."""
    return run_sql_script(spark, script, wiki_pages=read_table(spark, data_dir, "wiki_pages"))


YEARLY_ACTIVITY_SQL = f"""
WITH edit AS (SELECT year(revision_ts) AS year, * FROM ({_REVS.replace('FROM wiki_pages', 'FROM (SELECT id, any_value(title) AS title, any_value(revision) AS revision FROM wiki_pages GROUP BY id)')})
              WHERE revision_ts IS NOT NULL),
     editor AS (SELECT year, contributor_id, count(*) AS n FROM edit WHERE contributor_id IS NOT NULL GROUP BY ALL)
SELECT year, count(*) AS revisions, count(*) FILTER (WHERE is_minor) AS minor_revisions,
       count(*) FILTER (WHERE length(text) - length(replace(text, 'http', '')) <= 20) AS few_link_revisions,
       (SELECT count(*) FROM editor WHERE editor.year = edit.year) AS contributors,
       (SELECT count(*) FROM editor WHERE editor.year = edit.year AND n >= 2) AS repeat_contributors
FROM edit GROUP BY year
"""
