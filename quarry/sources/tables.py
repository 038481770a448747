"""Reading the stored source tables and managing catalog tables.

The jobs read Parquet tables kept side by side in one data folder, one file or
folder per table named ``<table>.parquet``.  Only the columns a job selects are
read: Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import hadoop_fs, list_dir_names, rename_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern for a stored table that a streaming file source accepts.

    A stream source needs a folder or a glob; the pattern matches exactly the
    table's path, be it a single file or a folder of part files.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``line`` row per line (split across tasks)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_folder_lines(spark: SparkSession, folder: str, file_col: str = "source_file") -> DataFrame:
    """The lines of all text files under ``folder``, each with its file's path relative to it."""
    fs, jpath = hadoop_fs(spark, folder)
    bare = lambda path: re.sub("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)
    root = bare(fs.makeQualified(jpath).toString()).rstrip("/")
    # File paths come URL-encoded, though with a plain plus sign.
    found = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = F.substring(F.regexp_replace(found, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), len(root) + 2, 2 ** 31 - 1)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(inside.alias(file_col), F.col("value").alias("line"))


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path``.

    The version appears as a whole, by one rename, and earlier ones stay for jobs
    that still read them; ``df`` may itself come from the table.
    """
    spark = df.sparkSession
    staged = f"{path}/.staged-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    rename_path(spark, staged, f"{path}/version-{max(_versions(spark, path), default=0) + 1:09d}")
    return read_published(spark, path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name[8:]) for name in list_dir_names(spark, path) if re.fullmatch("version-[0-9]+", name)]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table that ``publish_table`` stores."""
    return spark.read.parquet(f"{path}/version-{max(_versions(spark, path)):09d}")


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@contextmanager
def scratch_database(spark: SparkSession, location: str, prefix: str = "quarry_scratch"):
    """A database created for one job and dropped with its tables afterwards.

    The name is new on every run, so an existing database is never dropped;
    only the tables created inside the scratch database go away with it.
    """
    name = _check_ident(f"{prefix}_{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    try:
        yield name
    finally:
        for table in spark.catalog.listTables(name):
            spark.sql(f"DROP TABLE IF EXISTS {name}.{_check_ident(table.name)}")
        spark.sql(f"DROP DATABASE IF EXISTS {name}")


def load_text_table(spark: SparkSession, lines: DataFrame, table: str,
                    column: str = "line") -> None:
    """Load lines into a managed table of one string column.

    The lines are copied into the table's own storage, so the input stays
    where and as it is.
    """
    lines.select(column).write.mode("append").saveAsTable(table)


def external_text_table(spark: SparkSession, table: str, location: str,
                        column: str = "line") -> None:
    """Declare an external table of one string column over text files.

    Nothing is copied; dropping the table leaves the files in place.
    """
    spark.sql(f"CREATE TABLE {table} ({_check_ident(column)} STRING) "
              f"USING text LOCATION '{location}'")


def save_word_counts(counts: DataFrame, table: str) -> None:
    """Store a word-count DataFrame once as a Parquet catalog table, for
    several later queries to read instead of recounting."""
    counts.write.format("parquet").saveAsTable(table)


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames (batch or streaming) registered as temporary
    views under the given names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(_check_ident(name))
    return spark.sql(sql)
