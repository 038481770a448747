"""Running Structured Streaming queries to a durable result.

- ``land_files``: a streaming copy of a stored table into a watched folder.
  The file sink commits every file through its ``_spark_metadata`` log, so
  Spark readers of the folder (batch or stream) only see committed files, and
  a restart from the checkpoint lands no record twice.
- ``run_complete``: run an aggregating stream in complete mode and keep the
  final result table.
- ``run_keyed_batches``: run a stream whose every micro-batch writes its
  rows under its own batch id, so a retried batch replaces rather than
  duplicates its output.
- ``stage_by_minute`` and ``replay_minutes``: replay stored records through
  a long-running query in the order of their arrival, one minute or one step
  of several minutes per micro-batch.  Each folder is published into the
  watched folder with one atomic rename and processed before the next one.

All checkpoints and outputs live under the shared folder from
``spark.checkpoint.dir`` (see ``quarry.session``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.session import hadoop_fs, list_dir_names, make_dirs, rename_path


def land_files(spark: SparkSession, source_path: str, schema: T.StructType, folder: str,
               checkpoint: str, fmt: str = "parquet", max_records: int | None = None,
               options: dict[str, str] | None = None, files: int | None = None) -> None:
    """Copy the Parquet files at ``source_path`` into ``folder`` as a stream.

    Each output file holds at most ``max_records`` records.  With ``files``
    the rows are dealt evenly over that many files, however few the source
    has.  Runs until all currently available input is landed; calling it again
    with the same checkpoint lands only input that arrived since.
    """
    source = spark.readStream.schema(schema).parquet(source_path)
    if files:
        source = source.repartition(files)
    writer = (source.writeStream.format(fmt)
              .options(**(options or {}))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    query = writer.start(folder)
    query.awaitTermination()
    _raise_if_failed(query)


def _raise_if_failed(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def run_complete(stream: DataFrame, out_path: str, checkpoint: str,
                 query_name: str | None = None, start_only: bool = False):
    """Run an aggregating stream in complete mode until the input is used up.

    Every trigger overwrites ``out_path`` with the whole result table, so the
    last successful trigger leaves the final table there.  Returns the
    stored table, or the running query when ``start_only`` is set.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (stream.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    if start_only:
        return query
    query.awaitTermination()
    _raise_if_failed(query)
    return read_result(spark, out_path, stream)


def run_with_restart(open_stream: Callable[[int | None], DataFrame], write: Callable[[DataFrame, int], None],
                     checkpoint: str, output_mode: str = "complete") -> int:
    """Run a stream, stop it after its first micro-batch, and restart it from
    the checkpoint until the input is used up.

    ``open_stream`` takes the number of files for each micro-batch: one until
    the stop, so that something is left to do, and no limit (None) afterwards.
    ``write`` stores each micro-batch.  Returns the number of input rows both runs
    processed; with exactly-once sources that equals the input size.
    """
    def start(stream: DataFrame, trigger: dict) -> StreamingQuery:
        return (stream.writeStream.outputMode(output_mode).foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    first = start(open_stream(1), {"processingTime": "1 second"})
    while first.lastProgress is None and first.exception() is None and first.isActive:
        first.awaitTermination(0.2)
    first.stop()
    _raise_if_failed(first)
    second = start(open_stream(None), {"availableNow": True})
    second.awaitTermination()
    _raise_if_failed(second)
    return sum(p["numInputRows"] for query in (first, second) for p in query.recentProgress)


def run_complete_with_restart(open_stream: Callable[[int | None], DataFrame], out_path: str,
                              checkpoint: str) -> tuple[DataFrame, int]:
    """``run_with_restart`` in complete mode: the final table and the rows processed."""
    rows = run_with_restart(open_stream, lambda batch, _: batch.write.mode("overwrite").parquet(out_path), checkpoint)
    like = open_stream(None)
    return read_result(like.sparkSession, out_path, like), rows


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def read_result(spark: SparkSession, out_path: str, like: DataFrame) -> DataFrame:
    """The stored result, or an empty frame with the stream's schema."""
    if not _exists(spark, out_path):  # no trigger ran: the input was empty
        return _empty_like(spark, like)
    return spark.read.parquet(out_path)


def batch_sink(out_path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch to ``out_path/batch=<id>``.

    Writing by batch id makes a retried batch overwrite its own earlier
    attempt instead of adding rows twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    return write


def write_stream_result(stream: DataFrame, checkpoint: str, mode: str = "complete",
                        sink: str = "console", num_rows: int = 50,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start a query printing (or sinking) its result table on every trigger,
    untruncated and at most ``num_rows`` rows per print."""
    writer = (stream.writeStream.outputMode(mode).format(sink)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if sink == "console":
        writer = writer.option("truncate", "false").option("numRows", num_rows)
    return writer.start()


def run_streams(*queries: StreamingQuery) -> None:
    """Wait for several running queries and fail if any of them failed."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        _raise_if_failed(query)


def run_keyed_batches(stream: DataFrame, out_path: str, checkpoint: str,
                      transform: Callable[[DataFrame], DataFrame] | None = None,
                      output_mode: str = "append") -> None:
    """Run a stream to completion, each micro-batch stored under its id."""
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(batch_sink(out_path, transform))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _raise_if_failed(query)


def read_batches(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """All stored micro-batch outputs with their ``batch`` id column."""
    if not _exists(spark, out_path):  # no batch has produced output yet
        return spark.createDataFrame(
            [], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return spark.read.parquet(out_path)


def latest_values(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The last values stored for each key of an update-mode stream.

    Such a stream stores only the keys that a micro-batch changed; ``batches`` is
    what ``read_batches`` returns.
    """
    values = [name for name in batches.columns if name not in (*keys, "batch")]
    return batches.groupBy(*keys).agg(*[F.max_by(name, "batch").alias(name) for name in values])


def disk_state_session(spark: SparkSession) -> SparkSession:
    """A session for streams that remember many keys: same cluster, its own SQL settings.

    State lives on the executors' disks instead of in their heaps, and each
    micro-batch saves only its changes to the checkpoint.
    """
    session = spark.newSession()
    store = "spark.sql.streaming.stateStore"
    session.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    session.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")
    # Without this, every state partition reserves megabytes of disk up front.
    session.conf.set(f"{store}.rocksdb.allowFAllocate", "false")
    return session


STAGED_ROWS_PER_FILE = 1_000_000
#: Rows of one replayed step for each partition of the state.
STATE_ROWS = 50_000


def file_count(df: DataFrame, least: int, rows_per_file: int = STAGED_ROWS_PER_FILE) -> int:
    """How many files to deal the rows of ``df`` over: ``least``, or more where
    a file would hold over ``rows_per_file`` rows.  A task writes or reads a file."""
    return max(least, math.ceil(df.count() / rows_per_file))


def stage_by_minute(df: DataFrame, minute_col: str, staging: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None,
                    rows_per_file: int = STAGED_ROWS_PER_FILE, files_col: str | None = None,
                    not_stored: Iterable[str] = ()) -> None:
    """Write ``df`` into one sub-folder per arrival minute (one job, parallel).

    ``minute_col`` holds the arrival minute as epoch minutes; it is dropped
    from the files and kept only in the folder name.  A minute is written by
    ``ceil(rows / rows_per_file)`` tasks, spread by a hash of the row, so one
    very busy minute is not written by a single task; the per-minute counts
    are one row per minute.  Where ``files_col`` of ``df`` holds that number of
    tasks already, the rows are not counted again; it is dropped as well.
    ``not_stored`` names columns that only take part in the hash.
    """
    if files_col is None:
        files_col = "_buckets"
        counts = df.groupBy(minute_col).agg(
            F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("bigint").alias(files_col))
        df = df.join(counts, minute_col)
    values = [name for name in df.columns if name != files_col]
    salted = df.withColumn("_part", F.pmod(F.xxhash64(*values), F.col(files_col))).drop(files_col, *not_stored)
    (salted.repartition(minute_col, "_part").drop("_part")
     .write.mode("overwrite").format(fmt).options(**(options or {}))
     .partitionBy(minute_col).save(staging))


def staged_minutes(spark: SparkSession, staging: str, minute_col: str) -> list[tuple[int, str]]:
    """``(minute, folder name)`` of every staged minute, in time order."""
    prefix = f"{minute_col}="
    names = [n for n in list_dir_names(spark, staging) if n.startswith(prefix)]
    return sorted((int(n[len(prefix):]), n) for n in names)


def replay_session(spark: SparkSession, step_rows: int) -> SparkSession:
    """A session for replay queries: same cluster, its own SQL settings.

    No-data micro-batches are switched off so every micro-batch is one
    published step, and late rows are judged against the watermark computed
    after the previous batch, the same one that evicts state (the setting
    that allows several stateful operators would judge them against the
    watermark of the batch before).  Replay queries have one stateful
    operator.

    Every micro-batch loads and commits every state partition, empty ones too.  So
    the state gets only as many as the ``step_rows`` rows of the largest step need:
    at most the application's number of shuffle partitions or, where it names none,
    one for each core.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    session.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    partitions = "spark.sql.shuffle.partitions"
    chosen = spark.conf.get(partitions)
    if chosen == "200" and not spark.sparkContext.getConf().contains(partitions):
        chosen = str(spark.sparkContext.defaultParallelism)
    session.conf.set(partitions, str(max(1, min(int(chosen), math.ceil(step_rows / STATE_ROWS)))))
    return session


def replay_minutes(spark: SparkSession, staging: str, minute_col: str, watched: str,
                   query: StreamingQuery, staged: DataFrame, minutes_per_step: int = 1) -> int:
    """Publish staged minutes into ``watched`` in time order and process them.

    Each minute folder appears with one atomic rename; after every
    ``minutes_per_step`` minutes the query processes what is available, so a
    step is one micro-batch of whole minutes.  A final file without rows triggers
    one more batch, so windows closed by the last watermark are emitted and
    their state released.  The minutes are Parquet files with the columns of
    ``staged``.  The query must read ``watched`` with ``recursiveFileLookup`` and
    be running.  Returns the number of minutes.
    """
    make_dirs(spark, watched)
    minutes = staged_minutes(spark, staging, minute_col)
    for i, (minute, name) in enumerate(minutes, start=1):
        rename_path(spark, f"{staging}/{name}", f"{watched}/minute-{minute:012d}")
        if i % minutes_per_step == 0 or i == len(minutes):
            query.processAllAvailable()
            _raise_if_failed(query)
    flush = f"{staging}/flush"
    staged.limit(0).write.parquet(flush)
    rename_path(spark, flush, f"{watched}/minute-999999999999")
    query.processAllAvailable()
    _raise_if_failed(query)
    return len(minutes)
