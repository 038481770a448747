"""Exact duplicates by skew-safe combining of full contents.

Rows with equal texts are combined three times: within each map task, then
per (digest, salt), then per digest.  A text that a third of the corpus shares
so reaches the last step as one row per salt.  Every step groups by the whole
normalised text as well as its digest, so no two different texts ever merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import ascii_lower, column, other_columns, stored, text_or_empty


def _digest(content: Column, digest_bytes: int) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, digest_bytes)


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   salts: int = 32, digest_bytes: int = 32) -> DataFrame:
    """One stored row per distinct text: digest, keep_id and group_size.

    ``content`` holds the text itself only where two different texts share a
    digest, which the joins on the digest then tell apart.
    """
    content = ascii_lower(text_or_empty(text_col))
    merged = (docs.select(column(id_col).alias("id"), content.alias("content"))
              .select("id", "content", _digest(F.col("content"), digest_bytes).alias("digest"),
                      F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
              .groupBy("digest", "salt", "content")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    groups = (merged.repartition("digest").groupBy("digest", "content")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    # An order by digest alone: the texts aren't compared again here.
    rivals = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    return stored(groups.withColumn("rivals", rivals).select(
        "digest", "keep_id", "group_size",
        F.when(F.col("rivals") > 1, F.col("content")).alias("content")), "text-groups")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` (digest, content, ...) joined with the group of their text."""
    shared = groups.where("content IS NOT NULL")
    plain = rows.drop("content").join(groups.where("content IS NULL").drop("content"), "digest")
    if shared.isEmpty():
        return plain
    return plain.unionByName(rows.join(shared, ["digest", "content"]).drop("content"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 32, digest_bytes: int = 32) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  Returns the id column, ``keep_id`` (the largest id of the group),
    ``group_size`` (its rows), ``kept`` (whether this row's id is that one)
    and ``text_sha256`` of the normalised text.  Rows that repeat both id and
    text agree in all of these.  A null id is kept only if its whole group has
    none.  An empty input gives no rows.
    """
    groups = content_groups(docs, id_col, text_col, salts, digest_bytes)
    content = ascii_lower(text_or_empty(text_col))
    rows = (docs.select(column(id_col).alias("id"), content.alias("content"))
            .select("id", "content", F.unhex(F.sha2("content", 256)).alias("sha"))
            .withColumn("digest", F.substring("sha", 1, digest_bytes)))
    return _with_groups(rows, groups).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          salts: int = 32, digest_bytes: int = 32) -> DataFrame:
    """One row of ``docs`` per distinct text, with all its columns.

    The row with the largest id stays; of rows that repeat that id too, any one.
    """
    groups = content_groups(docs, id_col, text_col, salts, digest_bytes)
    content = ascii_lower(text_or_empty(text_col))
    row = F.struct(*[column(name) for name in docs.columns])
    rows = (docs.select(row.alias("row"), column(id_col).alias("id"), content.alias("content"))
            .withColumn("digest", _digest(F.col("content"), digest_bytes)))
    shared = groups.where("content IS NOT NULL")

    def winners(rows: DataFrame, groups: DataFrame, *key: str) -> DataFrame:
        groups = groups.select(*[F.col(k).alias(f"group_{k}") for k in key], "keep_id")
        same = F.col("id").eqNullSafe(F.col("keep_id"))
        for k in key:
            same = same & (F.col(k) == F.col(f"group_{k}"))
        first = Window.partitionBy("id", *key).orderBy("id")
        return (rows.join(groups, same, "left_semi")
                .withColumn("copy", F.row_number().over(first)).where("copy = 1").select("row.*"))

    plain = winners(rows.drop("content"), groups.where("content IS NULL"), "digest")
    if shared.isEmpty():
        return plain
    return plain.unionByName(winners(rows, shared, "digest", "content"))
