"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["corpus_lines", "wiki_pages", "wiki_xml", "wiki_stored_pages", "flow_records", "flow_packets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("quarry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="quarry-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    g, e = Counter(got), Counter(expected)
    assert g == e, (f"{len(got)} rows vs {len(expected)} expected; "
                    f"extra {list((g - e).items())[:3]}, missing {list((e - g).items())[:3]}")
