"""WARC archives with a two-level capture index.

Pages go to record-wise compressed archives.  Their captures, sorted by
reversed host and path, lie in compressed blocks; a sparse directory keeps the
first key of each block.  A lookup searches the directory, then one block, and
reads just the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import column, stored, text_or_empty
from quarry.session import hadoop_fs, make_dirs, work_path
from quarry.sources.sinks import materialize

CAPTURE = "url_key string, page_id bigint, archive string, start bigint, size bigint"
BLOCK = "first_key string, last_key string, file string, start bigint, size bigint, captures int"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload binary")
#: Neighbouring records are fetched in one read of at most about this many bytes.
READ_BYTES = 4_000_000
#: Compressed bytes that one task reads, about; fewer while cores would be idle.
TASK_BYTES = 64_000_000


def url_key(url: str | None) -> str:
    """The key by which captures sort: reversed host, port, path and query."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a URL; it still has its place in the index
        return ")" + (url or "")
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that tasks open the same file system."""
    system, hadoop_path = hadoop_fs(spark, path)
    return system.makeQualified(hadoop_path).toString()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the headers and leaves the payload out."""
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        head.append("WARC-Type: response")
        block += payload
    else:
        head += ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as ``*.warc.gz`` and index them.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id holds the payload and the others refer to it.  Null html
    counts as empty.  Each task writes archives of its own under new names; the
    captures returned name only those of tasks that succeeded, so a lost
    executor leaves at worst a file that nothing points to.
    """
    spark = pages.sparkSession
    root = _qualified(spark, folder)
    make_dirs(spark, f"{folder}/archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(column("page_id").cast("bigint").alias("page_id"), column("url").cast("string").alias("url"),
                        text_or_empty("html").alias("html")).withColumn("content", F.unhex(F.sha2("html", 256)))
    shared = materialize(rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("content")
                         .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), f"{folder}/shared")
    linked = rows.join(shared, "content", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = f"archives/{uuid.uuid4().hex}.warc.gz"
        file, at = None, 0
        for batch in batches:
            captures = []
            for page_id, url, html, refers_to in zip(*batch.columns):
                if file is None:
                    system, path = _file_system(f"{root}/{archive}")
                    file = system.open_output_stream(path, compression=None)
                url = url.as_py()
                member = gzip.compress(warc_record(page_id.as_py(), url, html.as_py().encode(), refers_to.as_py(), date), 4, mtime=0)
                file.write(member)
                captures.append((url_key(url), page_id.as_py(), archive, at, len(member)))
                at += len(member)
            if captures:
                yield _rows(captures, _CAPTURES)
        if file:
            file.close()

    return materialize(linked.mapInArrow(write, CAPTURE), f"{folder}/captures")


_CAPTURES = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("start", pa.int64()), ("size", pa.int64())])
_BLOCKS = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("captures", pa.int32())])
_PLACES = pa.schema([("file", pa.string()), ("key", pa.string())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def build_index(captures: DataFrame, folder: str, block_captures: int = 1000) -> DataFrame:
    """Sort captures into compressed blocks; returns the stored block directory."""
    root = _qualified(captures.sparkSession, folder)
    make_dirs(captures.sparkSession, f"{folder}/index")
    names = _CAPTURES.names
    # The page id splits a key that many captures share over several tasks.
    ordered = captures.select(*names).repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, at, file, held = f"index/{uuid.uuid4().hex}.cdx", 0, None, []

        def block() -> pa.RecordBatch:
            nonlocal file, at, held
            if file is None:
                system, path = _file_system(f"{root}/{name}")
                file = system.open_output_stream(path, compression=None)
            data = zlib.compress("\n".join(map(json.dumps, held)).encode())
            file.write(data)
            row = (held[0][0], held[-1][0], name, at, len(data), len(held))
            at, held = at + len(data), []
            return _rows([row], _BLOCKS)

        for batch in batches:
            for capture in zip(*[c.to_pylist() for c in batch.columns]):
                held.append(capture)
                if len(held) == block_captures:
                    yield block()
        if held:
            yield block()
        if file:
            file.close()

    return materialize(ordered.mapInArrow(write, BLOCK), f"{folder}/directory")


def _block_reader(root: str) -> Callable[[str, int, int], list[list]]:
    def read(name: str, start: int, size: int) -> list[list]:
        system, path = _file_system(f"{root}/{name}")
        with system.open_input_file(path) as file:
            return [json.loads(line) for line in zlib.decompress(file.read_at(size, start)).decode().split("\n")]
    return read


def find_captures(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """Captures of all ``urls``, each capture once, found by binary search.

    A key is looked up among the index files, then in the directory of one file,
    then in one block.  Only blocks that may hold a wanted key are read, each
    while its neighbours in the sort order are looked up.  URLs without a
    capture give no row; a null URL finds the pages that had none.
    """
    spark = urls.sparkSession
    read = _block_reader(_qualified(spark, folder))
    directory = spark.read.schema(BLOCK).parquet(f"{folder}/directory")
    # One row for each task that wrote the index.
    files = sorted(map(tuple, directory.groupBy("file").agg(F.min("first_key"), F.max("last_key")).select(
        "min(first_key)", "max(last_key)", "file").collect()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = [(file, key) for key in {url_key(url) for url in batch.column(0).to_pylist()} for _, _, file in _around(files, key)]
            if placed:
                yield _rows(placed, _PLACES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks, held, lines = None, [], None, []
        for batch in batches:
            found = []
            for file, key, *block in zip(*[c.to_pylist() for c in batch.columns]):
                if file != current:
                    current, blocks, held = file, [], None
                if key is None:  # a file's directory comes before the keys to look up in it
                    blocks.append(block)
                    continue
                for near in _around(blocks, key):
                    if near is not held:
                        held, lines = near, read(file, *near[2:])
                    found += lines[bisect.bisect_left(lines, key, key=itemgetter(0)):bisect.bisect_right(lines, key, key=itemgetter(0))]
            if found:
                yield _rows(found, _CAPTURES)

    wanted = urls.select(column(url_col).cast("string")).mapInArrow(place, "file string, key string").distinct()
    return (wanted.unionByName(directory.select("file", "first_key", "last_key", "start", "size"), allowMissingColumns=True)
            .repartitionByRange("file").sortWithinPartitions("file", "key", "first_key", "last_key")
            .select("file", "key", "first_key", "last_key", "start", "size").mapInArrow(search, CAPTURE))


def _around(spans: list, key: str) -> list:
    """Of sorted (first key, last key, ...), those that may hold ``key``."""
    return spans[bisect.bisect_left(spans, key, key=itemgetter(1)):bisect.bisect_right(spans, key, key=itemgetter(0))]


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The records that ``captures`` point to.

    Captures are sorted by their place in the archives, so neighbours come with
    one range read.  The bytes they point to, not their own few, set the number
    of tasks.
    """
    spark = captures.sparkSession
    root = _qualified(spark, folder)
    captures = stored(captures.select("archive", "start", "size"), "wanted-captures")
    size = captures.agg(F.sum("size")).first()[0] or 0
    tasks = max(size // TASK_BYTES, min(size // READ_BYTES, spark.sparkContext.defaultParallelism)) + 1
    placed = captures.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted: list[tuple[str, int, int]] = []
            for capture in zip(*[c.to_pylist() for c in batch.columns]):
                if wanted and (capture[0] != wanted[-1][0] or capture[1] != wanted[-1][1] + wanted[-1][2] or capture[1] - wanted[0][1] > READ_BYTES):
                    yield _fetch(root, wanted)
                    wanted = []
                wanted.append(capture)
            if wanted:
                yield _fetch(root, wanted)

    return placed.mapInArrow(run, RECORD)


def _fetch(root: str, wanted: list[tuple[str, int, int]]) -> pa.RecordBatch:
    """Records that lie side by side in one archive."""
    (archive, first, _), (_, last, size) = wanted[0], wanted[-1]
    system, path = _file_system(f"{root}/{archive}")
    with system.open_input_file(path) as file:
        data = file.read_at(last + size - first, first)
    return pa.RecordBatch.from_pylist([read_record(gzip.decompress(data[start - first:start - first + n])) for _, start, n in wanted], _RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, index them, and look every page's URL up to read its records back.

    ``folder`` must be new and reachable from all executors; by default it lies
    in the shared work folder.  Returns page_id, url, record_type, refers_to,
    payload_bytes, payload_digest (bare base32 SHA-1) and payload, which is null
    for revisits.  An empty table gives an empty archive.
    """
    folder = folder or work_path(pages.sparkSession, "warc")
    build_index(write_archives(pages, folder, min_revisit_bytes), folder)
    return read_captures(find_captures(pages, folder), folder)
