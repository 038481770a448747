"""Wiki dump XML: page elements parsed into nested rows.

Two inputs are supported:

- a table of raw ``<page>`` elements, one per row (``parse_page_elements``);
- one or more raw dump files (``read_dump_elements``), split across tasks by
  reading them as text with ``</page>`` as the record separator, so a single
  multi-gigabyte dump is parsed in parallel instead of by one task.

Parsing uses Spark's built-in ``from_xml`` with a declared schema.  Elements
that are not well-formed land in a corrupt-record column and are quarantined
instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

CONTRIBUTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
])

REVISION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("contributor", CONTRIBUTOR),
    T.StructField("minor", T.StringType()),
    T.StructField("text", T.StringType()),
])

# A page as the jobs read it; ``revision`` is an array because a page may
# carry several revisions.
PAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("revision", T.ArrayType(REVISION)),
])

ALL_REVISION_FIELDS = ("id", "timestamp", "contributor.id", "contributor.username",
                       "contributor.ip", "minor", "text")


def page_schema(revision_fields=None) -> T.StructType:
    """The page schema keeping only some revision fields.

    ``revision_fields`` names fields of a revision, with ``contributor.x``
    for contributor children; None keeps them all.  Reading a stored table
    with a narrow schema makes the Parquet scan skip the other leaf columns
    (above all the revision text), which column pruning alone cannot do
    through an exploded array.
    """
    if revision_fields is None:
        return PAGE
    wanted = set(revision_fields)
    unknown = wanted - set(ALL_REVISION_FIELDS)
    if unknown:
        raise ValueError(f"unknown revision fields: {sorted(unknown)}")
    contributor = [f for f in CONTRIBUTOR.fields if f"contributor.{f.name}" in wanted]
    fields = []
    for f in REVISION.fields:
        if f.name == "contributor":
            if contributor:
                fields.append(T.StructField("contributor", T.StructType(contributor)))
        elif f.name in wanted:
            fields.append(f)
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("revision", T.ArrayType(T.StructType(fields))),
    ])


PARSE_OPTIONS = {
    # Keep white space inside element text as written.
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


XML_DECLARATION = r"^\s*<\?xml[^>]*\?>"


def _with_text_ids(kind: T.DataType) -> T.DataType:
    """``kind`` with strings in place of numbers."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_text_ids(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_text_ids(kind.elementType))
    return T.StringType()


def parse_page_elements(elements: DataFrame, xml_col: str = "xml",
                        schema: T.StructType = PAGE, row_tag: str = "page") -> DataFrame:
    """Parse one ``<page>`` element per row.

    Adds ``page`` (the parsed struct, null when malformed) and ``well_formed``:
    a value is one element, beside which only white space and comments may
    stand.  Every other input column is kept.  An id that is not a number is
    null and leaves its page well-formed.
    """
    # The parser stops after a value's first element.  Inside an element of its
    # own, whatever else the value holds comes to light.
    document = F.concat(F.lit("<document>"), F.regexp_replace(F.col(xml_col), XML_DECLARATION, ""), F.lit("</document>"))
    whole = T.StructType([
        T.StructField(row_tag, T.ArrayType(_with_text_ids(schema))),
        T.StructField("_VALUE", T.StringType()),
        T.StructField("xs_any", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT, T.StringType()),
    ])
    keep = [c for c in elements.columns]
    out = elements.select(*keep, F.from_xml(document, whole, PARSE_OPTIONS).alias("_parsed"))
    alone = (F.size(f"_parsed.{row_tag}") == 1) & F.col("_parsed.xs_any").isNull() & ~F.coalesce(F.col("_parsed._VALUE"), F.lit("")).rlike("\\S")
    well_formed = F.coalesce(F.col(f"_parsed.{CORRUPT}").isNull() & alone, F.lit(False))
    return out.select(
        *keep,
        F.when(well_formed, F.get(f"_parsed.{row_tag}", F.lit(0))).try_cast(schema).alias("page"),
        well_formed.alias("well_formed"),
    )


def read_xml_records(spark: SparkSession, path: str, row_tag: str = "page",
                     schema: T.StructType | None = PAGE, split: bool = False) -> DataFrame:
    """XML files as one nested row per ``row_tag`` element.

    By default Spark's built-in reader; with a declared schema (default: the
    page schema) nothing is inferred.  With ``split`` the files are cut into
    elements by ``read_dump_elements`` first, so one huge file is parsed by
    many tasks, and malformed elements come out as null rows instead of
    spoiling the rest; this needs a declared schema.
    """
    if split:
        if schema is None:
            raise ValueError("split reading needs a declared schema")
        parsed = parse_page_elements(read_dump_elements(spark, path, row_tag), schema=schema, row_tag=row_tag)
        return parsed.where("well_formed").select("page.*")
    reader = (spark.read.format("xml").option("rowTag", row_tag)
              .option("ignoreSurroundingSpaces", "false"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_dump_elements(spark: SparkSession, path: str, row_tag: str = "page", position_col: str | None = None) -> DataFrame:
    """Raw ``<row_tag>`` elements of XML dump files, one per row, as ``xml``.

    ``position_col`` names a column to add that sorts the elements as they stand
    in the files.

    The files are read as text records ending in ``</row_tag>``; text splits
    let every task take its own byte range of one large file.  A record may
    also hold the start of an element that was cut off before its end tag;
    each ``<row_tag>`` start becomes a row of its own, so the cut-off part is
    kept as a malformed element and the complete one after it survives.  The
    row tag must be written without attributes, must not be nested and must
    not occur inside CDATA or comments (entity-escaped text, as in wiki dumps,
    is fine).
    """
    open_tag, close_tag = f"<{row_tag}>", f"</{row_tag}>"
    chunks = spark.read.option("lineSep", close_tag).text(path)
    pieces = F.split(F.col("value"), re.escape(open_tag), -1)
    # The first piece is whatever precedes the first start tag (the dump's
    # header, or white space between elements).
    starts = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    last = F.size(starts) - 1
    elements = F.transform(starts, lambda body, i: F.when(
        i == last, F.concat(F.lit(open_tag), body, F.lit(close_tag)))
        .otherwise(F.concat(F.lit(open_tag), body)))
    if position_col is None:
        return chunks.select(F.explode(elements).alias("xml"))
    # Tasks may take the parts of a file in any order, but read each from its start.
    read = chunks.select(F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("record")).alias("chunk"), elements.alias("elements"))
    return (read.select("chunk", F.posexplode("elements").alias("piece", "xml"))
            .select("xml", F.struct("chunk", "piece").alias(position_col)))
