"""Jobs over a raw wiki XML dump: one ``<page>`` element per row of ``wiki_xml``.

Raw-line jobs scan the element text without parsing it, as a quick count
that needs no schema.  Structural jobs parse each element with ``from_xml``
against a declared schema; elements that are not well-formed are
quarantined with their ``page_seq`` instead of failing the job.

A dump stored as plain XML files instead of a table is read with
``quarry.sources.xml.read_dump_elements``, which splits one large file across
tasks; its output has the same ``xml`` column these jobs parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import count_lines_containing
from quarry.operators import wiki as WK
from quarry.plans.wiki import _export_repeat_revisions
from quarry.session import list_dir_names, work_path
from quarry.sources.sinks import materialize, report_count, write_csv_single
from quarry.sources.tables import publish_table, read_table, table_path
from quarry.sources.xml import page_schema, parse_page_elements, read_dump_elements

MINOR_MARKER = "<minor />"
# The three spellings of the minor-edit marker found in dumps.
MINOR_SPELLINGS = ("<minor />", "<minor/>", "<minor></minor>")


def elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_xml")


def parsed_pages(spark: SparkSession, data_dir: str, revision_fields=None) -> DataFrame:
    """``page_seq, xml, page, well_formed`` for every dump element.

    ``revision_fields`` limits the revision fields the parser materializes
    (see ``quarry.sources.xml.page_schema``); well-formedness is judged on
    the whole element either way.
    """
    return parse_page_elements(elements(spark, data_dir), schema=page_schema(revision_fields))


def well_formed_pages(spark: SparkSession, data_dir: str, revision_fields=None) -> DataFrame:
    return parsed_pages(spark, data_dir, revision_fields).where("well_formed")


def count_minor_lines(spark: SparkSession, data_dir: str, marker: str = MINOR_MARKER) -> DataFrame:
    """Lines of the raw dump containing ``marker``, counted without parsing."""
    return elements(spark, data_dir).agg(
        F.coalesce(F.sum(count_lines_containing("xml", marker)), F.lit(0)).cast("bigint")
        .alias("n"))


def minor_marker_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per spelling of the minor-edit marker, in one scan."""
    sums = elements(spark, data_dir).agg(*[
        F.coalesce(F.sum(count_lines_containing("xml", m)), F.lit(0)).cast("bigint")
        .alias(f"m{i}") for i, m in enumerate(MINOR_SPELLINGS)])
    rows = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(f"m{i}").alias("lines"))
                     for i, m in enumerate(MINOR_SPELLINGS)])
    return sums.select(F.inline(rows))


def _minor_in_page() -> F.Column:
    return F.array_size(F.filter(F.col("page.revision"), lambda r: r["minor"].isNotNull()))


def count_minor_revisions_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minor revisions of the well-formed pages, every marker spelling."""
    return well_formed_pages(spark, data_dir, ("minor",)).agg(
        F.coalesce(F.sum(_minor_in_page()), F.lit(0)).cast("bigint").alias("n"))


def minor_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``<minor />`` line count beside the parsed minor count, one scan."""
    parsed = parsed_pages(spark, data_dir, ("minor",))
    return parsed.agg(
        F.coalesce(F.sum(count_lines_containing("xml", MINOR_MARKER)), F.lit(0))
        .cast("bigint").alias("raw_lines"),
        F.coalesce(F.sum(F.when(F.col("well_formed"), _minor_in_page())), F.lit(0))
        .cast("bigint").alias("parsed_minor"))


DUMP_REVISION_COLUMNS = ["page_seq", "page_id", "title", "revision_id", "revision_ts",
                         "contributor_id", "username", "ip", "is_minor", "text"]


def parse_wiki_dump(spark: SparkSession, data_dir: str, table_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Flat revisions of every well-formed page, stored as a table.

    One parse and one write: the revisions of well-formed pages and the raw
    text of malformed elements (with their ``page_seq``) are written together,
    partitioned by ``well_formed``; the flat table and the quarantine are the
    two partitions, read back by partition pruning.  With ``table_path`` or
    ``quarantine_path`` the two parts are also copied there.
    """
    return _store_parsed(spark, parsed_pages(spark, data_dir), table_path, quarantine_path)


def parse_dump_files(spark: SparkSession, path: str, table_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """``parse_wiki_dump`` over plain XML dump files; one large file is split
    over tasks.  ``page_seq`` grows with the position in the files, with gaps."""
    found = read_dump_elements(spark, path).withColumn("page_seq", F.monotonically_increasing_id())
    return _store_parsed(spark, parse_page_elements(found, schema=page_schema()), table_path, quarantine_path)


def dump_table_reconciliation(spark: SparkSession, data_dir: str,
                              quarantine_path: str | None = None) -> DataFrame:
    """Revisions of the raw dump against the stored page table, page by page:
    how many match, are missing from the table, are extra there, or differ.

    Checks a dump load.  Malformed elements go to the quarantine, as in
    ``parse_wiki_dump``.
    """
    stored = spark.read.schema(page_schema()).parquet(table_path(data_dir, "wiki_stored_pages"))
    return WK.compare_revisions(parse_wiki_dump(spark, data_dir, quarantine_path=quarantine_path),
                                WK.flatten_revisions(stored))


def refresh_pages_from_dump_file(stored: DataFrame, dump_path: str, table: str) -> DataFrame:
    """Bring ``stored`` pages up to date from a newer dump and publish them at ``table``.

    ``stored`` holds nested pages, such as the newest version of ``table`` itself
    (``quarry.sources.tables.read_published``).  Pages of the dump replace those
    of the same id; pages without a numeric id are passed over.  One large dump
    file is read by many tasks.  Returns the flat revisions of the new version;
    refreshing again from the same file changes nothing.
    """
    spark = stored.sparkSession
    found = parse_page_elements(read_dump_elements(spark, dump_path, position_col="position"))
    newer = found.where("well_formed").select("page.*", "position")
    pages = publish_table(WK.refreshed_pages(stored, newer, "position"), table)
    named = [F.nullif(name, F.lit("")).alias(name) if name in ("username", "ip") else name for name in WK.FLAT_COLUMNS]
    return WK.flatten_revisions(pages).select(*named)


def _store_parsed(spark: SparkSession, parsed: DataFrame, table_path: str | None,
                  quarantine_path: str | None) -> DataFrame:
    work = work_path(spark, "parse_wiki_dump")
    element = WK._revision_type(parsed, "page.")
    r = F.col("r")
    rows = (parsed.select(
        "page_seq", "well_formed",
        F.when(~F.col("well_formed"), F.col("xml")).alias("xml"),
        F.col("page.id").alias("page_id"), F.col("page.title").alias("title"),
        F.explode_outer("page.revision").alias("r"))
        .where(~F.col("well_formed") | r.isNotNull())
        .select("page_seq", "well_formed", "xml", "page_id", "title",
                *WK.revision_columns(r, element)))
    stored = f"{work}/parsed"
    rows.write.mode("overwrite").partitionBy("well_formed").parquet(stored)
    flat = _partition(spark, stored, True, rows.schema).select(*DUMP_REVISION_COLUMNS)
    quarantine = _partition(spark, stored, False, rows.schema).select("page_seq", "xml")
    if quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    if table_path:
        flat.write.mode("overwrite").parquet(table_path)
        return spark.read.parquet(table_path)
    return flat


def _partition(spark: SparkSession, stored: str, well_formed: bool, schema) -> DataFrame:
    """One ``well_formed`` partition of the stored parse (empty if none)."""
    folder = f"{stored}/well_formed={str(well_formed).lower()}"
    data_schema = T.StructType([f for f in schema.fields if f.name != "well_formed"])
    if not list_dir_names(spark, folder):
        return spark.createDataFrame([], data_schema)
    return spark.read.schema(data_schema).parquet(folder)


def few_link_pages_from_dump(spark: SparkSession, data_dir: str, max_links: int = 5,
                             export_path: str | None = None) -> DataFrame:
    """Pages of the dump whose latest text has at most ``max_links`` links,
    exported as one CSV file."""
    work = work_path(spark, "few_link_pages_from_dump")
    fields = ("id", "timestamp", "contributor.id", "minor", "text")
    latest = WK.latest_revisions(well_formed_pages(spark, data_dir, fields), page_struct="page")
    found = materialize(WK.pages_with_few_links(latest, max_links), f"{work}/rows")
    write_csv_single(found, export_path or f"{work}/csv", "page_id")
    report_count(found, "dump pages with at most %d links" % max_links)
    return found


def repeat_contributor_revisions_from_dump(spark: SparkSession, data_dir: str,
                                           min_revisions: int = 2,
                                           export_path: str | None = None) -> DataFrame:
    """Revisions of repeat contributors read from the dump, newest first per
    contributor, exported as one CSV file."""
    fields = ("id", "timestamp", "contributor.id", "contributor.username")
    revs = WK.flatten_revisions(well_formed_pages(spark, data_dir, fields), page_struct="page")
    return _export_repeat_revisions(spark, revs, min_revisions, export_path,
                                    "repeat_contributor_revisions_from_dump")
