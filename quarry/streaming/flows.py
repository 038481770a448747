"""Streaming network-flow jobs.

Flow exports arrive as CSV files in a watched folder.  Most jobs here first
land the stored ``flow_records`` (or ``flow_packets``) table into such a
folder with an exactly-once streaming copy, then run the streaming query
over it, so the same code serves live ingestion and backfills.

Output modes:

- complete: the running aggregate over everything received; the final table
  equals the batch job over the same rows (late rows included).
- update / append with a ten-minute watermark: rows are replayed in the order
  they were exported and judged by the watermark in force at their export
  minute, so late rows are dropped exactly as in a live run of one micro-batch
  a minute; state for windows behind the watermark is released.
- per batch: no state between micro-batches; each stores its sums under its
  batch id, so retries do not duplicate, and reading adds them up.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from quarry.functions.times import parse_epoch_millis, parse_export_time
from quarry.operators import flows as FL
from quarry.operators import packets as PK
from quarry.plans.flows import PACKET_FIELDS_SQL, PACKET_FLOWS_SQL
from quarry.session import make_dirs, work_path
from quarry.sources.flows import (
    CSV_OPTIONS, FLOW_SCHEMA, read_flow_csv, read_flow_csv_stream,
)
from quarry.sources.sinks import materialize
from quarry.sources.tables import read_table, table_glob
from quarry.streaming.schemas import MINUTE_CONTACTS, MINUTE_OCTETS, OCTET_PARTS, PACKET_VALIDITY
from quarry.streaming.runner import (
    batch_sink, disk_state_session, file_count, land_files, read_batches, read_result, replay_minutes,
    STAGED_ROWS_PER_FILE, replay_session, run_complete, run_complete_with_restart,
    run_keyed_batches, run_streams, stage_by_minute,
)

log = logging.getLogger("quarry")

WATERMARK_DELAY = "10 minutes"
LANDING_MAX_RECORDS = 10_000


# ---------------------------------------------------------------------------
# Landing.

def land_flow_records(spark: SparkSession, data_dir: str, folder: str, checkpoint: str,
                      max_records: int | None = None, files: int | None = None) -> None:
    """Land ``flow_records`` as CSV files (see ``land_files`` for their sizes)."""
    land_files(spark, table_glob(data_dir, "flow_records"), FLOW_SCHEMA, folder, checkpoint,
               fmt="csv", max_records=max_records, options=CSV_OPTIONS, files=files)


def land_flow_files(spark: SparkSession, data_dir: str,
                    max_records: int = LANDING_MAX_RECORDS) -> DataFrame:
    """Land the flow records into a watched folder and read them back.

    Files hold at most ``max_records`` records and become visible only once
    committed; running the landing again from its checkpoint lands nothing
    twice.
    """
    work = work_path(spark, "land_flow_files")
    land_flow_records(spark, data_dir, f"{work}/landing", f"{work}/checkpoint", max_records)
    return read_flow_csv(spark, f"{work}/landing", multi_line=True)


def _landing(spark: SparkSession, data_dir: str, least_files: int | None = None,
             max_records: int = STAGED_ROWS_PER_FILE) -> str:
    """A fresh landing for each run: the stored table may have been rewritten.

    Fields may hold line breaks, so one task reads a whole file: none holds over
    ``max_records`` records.  With ``least_files`` there are that many or more.
    """
    landing = work_path(spark, "landing")
    files = least_files and file_count(read_table(spark, data_dir, "flow_records"), least_files, max_records)
    land_flow_records(spark, data_dir, f"{landing}/files", f"{landing}/checkpoint", max_records, files)
    return f"{landing}/files"


def watch_flows(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                multi_line: bool = False) -> DataFrame:
    """The flows of CSV exports arriving in ``folder``, as a stream that any
    operator of ``quarry.operators.flows`` takes."""
    return FL.typed_flows(read_flow_csv_stream(spark, folder, max_files_per_trigger, multi_line=multi_line))


def _landed_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_flows(spark, _landing(spark, data_dir), multi_line=True)


# ---------------------------------------------------------------------------
# Complete mode.

def _complete(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    work = work_path(spark, name)
    stream = _landed_flow_stream(spark, data_dir)
    return run_complete(build(stream), f"{work}/result", f"{work}/checkpoint")


def window_avg_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean octets per minute over the flow stream, newest window first."""
    result = _complete(spark, data_dir, "window_avg_octets", FL.window_avg_octets)
    return result.orderBy(F.desc("window_start"))


def window_max_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric maximum octets per minute over the flow stream, newest first."""
    result = _complete(spark, data_dir, "window_max_octets", FL.window_max_octets)
    return result.orderBy(F.desc("window_start"))


def repeated_pairs(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Directed pairs seen at least ``min_count`` times in a sliding two-minute
    window, as a complete-mode stream."""
    return _complete(spark, data_dir, "repeated_pairs",
                     lambda s: FL.repeated_pairs(s, min_count=min_count))


def window_octet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and maximum per minute as two concurrent queries on one source.

    Both queries read the same landed folder, each with its own checkpoint;
    the job waits for both and joins their final tables on the window.
    """
    work = work_path(spark, "window_octet_stats")
    stream = _landed_flow_stream(spark, data_dir)
    avg_stream = stream.groupBy(FL.window_col().alias("window")).agg(
        F.count(F.lit(1)).alias("flows"), FL.mean_octets().alias("avg_octets"))
    max_stream = stream.groupBy(FL.window_col().alias("window")).agg(
        F.max("octets").alias("max_octets"))
    queries = [
        run_complete(avg_stream, f"{work}/avg", f"{work}/avg-checkpoint", start_only=True),
        run_complete(max_stream, f"{work}/max", f"{work}/max-checkpoint", start_only=True),
    ]
    run_streams(*queries)
    avg = read_result(spark, f"{work}/avg", avg_stream)
    mx = read_result(spark, f"{work}/max", max_stream)
    return (avg.join(mx, "window")
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "flows", "avg_octets", "max_octets"))


#: Files that a table is landed in at least for a run that stops between two of them.
RESTART_FILES = 8


def window_avg_octets_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute average stream stopped after its first batch and
    restarted from its checkpoint; ends as an uninterrupted run does."""
    result, _ = restart_run(spark, data_dir)
    return result.orderBy(F.desc("window_start"))


def restart_run(spark: SparkSession, data_dir: str, files: int = RESTART_FILES) -> tuple[DataFrame, int]:
    """Run, stop after one of ``files`` or more files, restart for all
    others; returns the result and the number of input rows the two runs processed together."""
    work = work_path(spark, "window_avg_octets_restart")
    landing = _landing(spark, data_dir, files)
    return run_complete_with_restart(
        lambda max_files: FL.window_avg_octets(watch_flows(spark, landing, max_files, multi_line=True)),
        f"{work}/result", f"{work}/checkpoint")


def stream_console_preview(spark: SparkSession, data_dir: str, num_rows: int = 50,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Print each trigger's per-minute average table, newest windows first,
    untruncated and at most ``num_rows`` rows; returns the final table."""
    work = work_path(spark, "stream_console_preview")
    agg = FL.window_avg_octets(watch_flows(spark, _landing(spark, data_dir), max_files_per_trigger, multi_line=True))
    out = f"{work}/result"

    def show_and_store(batch: DataFrame, batch_id: int) -> None:
        # Two actions on one micro-batch: keep it instead of computing twice.
        batch.persist()
        try:
            print(f"-------- batch {batch_id} --------")
            batch.orderBy(F.desc("window_start")).show(num_rows, truncate=False)
            batch.write.mode("overwrite").parquet(out)
        finally:
            batch.unpersist()

    query = (agg.writeStream.outputMode("complete").foreachBatch(show_and_store)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_result(spark, out, agg).orderBy(F.desc("window_start"))


# ---------------------------------------------------------------------------
# Watermarked update / append modes, replayed in the order of export.

#: Steps that a replay takes at least, and the records of one at most.
REPLAY_STEPS = 8
REPLAY_STEP_RECORDS = 2_000_000
#: Records of one replayed file at most; a task reads a file.
REPLAY_FILE_RECORDS = 250_000


def _exported_records(records: DataFrame) -> DataFrame:
    """Records with a readable start and export time, with the export ``_minute``.

    Readable export times have a fixed width, so the text before the seconds tells
    minutes apart and sorts them; the time is parsed once, to see that it exists.
    """
    return (records.where(parse_epoch_millis("_c3").isNotNull() & parse_export_time("_c1").isNotNull())
            .select(*FL.TYPED_FIELDS, F.substring("_c1", 1, 16).alias("_minute")))


def replay_flow_aggregate(spark: SparkSession, records: DataFrame, build, output_mode: str,
                          name: str = "flow_replay", merge_quiet_minutes: bool = True,
                          rows_per_file: int = REPLAY_FILE_RECORDS, fields: list[str] = FL.TYPED_FIELDS) -> DataFrame:
    """Replay raw flow records in the order of their export minutes through
    ``build`` (a function of the typed flow stream) under a ten-minute
    watermark, in ``output_mode``.  Returns every micro-batch's output rows with
    their ``batch`` id.

    A record counts in the windows that were still open when its export minute
    (``_c1``) began; records without a readable export time belong to no minute.
    With ``merge_quiet_minutes`` many minutes share one micro-batch, so the time taken
    follows the number of records and not the length of the period.  Each flow then
    brings along the watermark that the minutes before its own have left
    (``closed_until``), and the windows of ``quarry.operators.flows`` go by it.  The
    stream's own watermark is never ahead of that one: it drops nothing more, emits
    windows and releases their state.  Without ``merge_quiet_minutes`` each minute is a
    micro-batch and the stream's watermark alone decides; the result is the same.

    Only ``fields`` are staged, as Parquet files: those that ``build`` makes use of,
    ``_c3`` among them.  By default these are all that typed flows are made of;
    what is made of others is null.
    """
    work = work_path(spark, name)
    staging, watched = f"{work}/staging", f"{work}/watched"
    timed = _exported_records(records)
    steps = FL.arrival_steps(FL.typed_flows(timed, keep=["_minute"]), "_minute", WATERMARK_DELAY,
                             REPLAY_STEP_RECORDS, REPLAY_STEPS)
    if not merge_quiet_minutes:
        start = parse_export_time(F.concat("_minute", F.lit(":00")))
        steps = steps.withColumn("step", F.floor(F.unix_seconds(start) / 60).cast("bigint")).drop(FL.CLOSED_UNTIL)
    # One small row per minute, stored: the records are read once more and shuffled once.
    steps = materialize(steps.withColumn("flows", F.sum("flows").over(Window.partitionBy("step"))), f"{work}/steps")
    session = replay_session(spark, steps.agg(F.max("flows")).first()[0] or 0)
    files = F.ceil(F.col("flows") / F.lit(rows_per_file)).alias("files")
    staged = timed.join(steps.select("*", files).drop("flows"), "_minute").drop("_minute")
    arriving = staged.drop("step", "files")
    unused = set(FL.TYPED_FIELDS) - set(fields)
    # Record numbers spread the flows of one moment over the files, even where they aren't stored.
    stage_by_minute(staged.drop(*unused - {"_c0"}), "step", staging, files_col="files", not_stored=unused & {"_c0"})
    make_dirs(spark, watched)
    stream = session.readStream.schema(arriving.schema).option("recursiveFileLookup", "true").parquet(watched)
    flows = FL.typed_flows(stream, keep=[FL.CLOSED_UNTIL] if merge_quiet_minutes else [])
    agg = build(flows.withWatermark("event_time", WATERMARK_DELAY))
    out = f"{work}/batches"
    query = (agg.writeStream.outputMode(output_mode).foreachBatch(batch_sink(out))
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime="0 seconds").start())
    try:
        n = replay_minutes(spark, staging, "step", watched, query, arriving)
        log.info("%s: replayed %d micro-batches", name, n)
    finally:
        query.stop()
    return read_batches(spark, out, agg.schema)


def _replay_flows(spark: SparkSession, data_dir: str, name: str, build, output_mode: str,
                  fields: list[str]) -> DataFrame:
    return replay_flow_aggregate(spark, read_table(spark, data_dir, "flow_records"), build, output_mode, name, fields=fields)


def final_update(batches: DataFrame, key: str, *columns: str) -> DataFrame:
    """The last value emitted for every key of an update-mode stream."""
    latest = Window.partitionBy(key).orderBy(F.desc("batch"))
    return (batches.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .select(*columns))


def window_flow_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute flow counts emitted once final under a ten-minute watermark."""
    batches = _replay_flows(spark, data_dir, "window_flow_counts_append",
                            FL.window_flow_counts, "append", ["_c3"])
    return batches.select("window_start", "window_end", "flows")


def repeated_pairs_append(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Directed pairs repeated in sliding two-minute windows, emitted once
    final under a ten-minute watermark."""
    batches = _replay_flows(spark, data_dir, "repeated_pairs_append",
                            FL.window_pair_counts, "append", ["_c3", "_c9", "_c10"])
    return (batches.where(F.col("flows") >= min_count)
            .select("window_start", "window_end", "src", "dst"))


def window_avg_octets_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute mean octets as an update-mode stream with a ten-minute
    watermark; the last value emitted for each window."""
    batches = _replay_flows(spark, data_dir, "window_avg_octets_update",
                            FL.window_avg_octets, "update", ["_c3", "_c15"])
    return final_update(batches, "window_start", "window_start", "window_end", "avg_octets")


# ---------------------------------------------------------------------------
# Alerts.

def _octet_totals(batch: DataFrame) -> DataFrame:
    return FL.minute_octets(FL.typed_flows(batch))


def octet_spikes(spark: SparkSession, data_dir: str, history_minutes: int = 60, least_minutes: int = 10,
                 deviations: float = 3.0) -> DataFrame:
    """Minutes whose octets rise far above those of the hour before.

    Reads the flow records as a stream that drops re-sent ones, however late
    they come.  Each micro-batch stores only its totals per minute; the alerts
    are judged on their sums, so late flows count in the minute they belong to.
    """
    work = work_path(spark, "octet_spikes")
    session = disk_state_session(spark)
    records = session.readStream.schema(FLOW_SCHEMA).parquet(table_glob(data_dir, "flow_records"))
    counted = records.select("_c0", "_c3", "_c9", "_c10", "_c15").where(parse_epoch_millis("_c3").isNotNull())
    run_keyed_batches(counted.dropDuplicates(["_c0"]), f"{work}/totals", f"{work}/checkpoint", _octet_totals)
    totals = (read_batches(spark, f"{work}/totals", MINUTE_OCTETS)
              .groupBy("window_start").agg(F.sum("octets").cast("decimal(38,0)").alias("octets")))
    return FL.octet_spikes(totals, history_minutes, least_minutes, deviations)


def _contacts(batch: DataFrame) -> DataFrame:
    return FL.minute_contacts(FL.typed_flows(batch))


def scan_alerts(spark: SparkSession, data_dir: str, min_destinations: int = 20) -> DataFrame:
    """Sources that contact at least ``min_destinations`` addresses within ten minutes.

    Reads the flow records as a stream.  Each micro-batch stores who contacted whom
    in which minute; the alerts are judged on all of that, so neither re-sent nor
    late flows change a count.
    """
    work = work_path(spark, "scan_alerts")
    records = spark.readStream.schema(FLOW_SCHEMA).parquet(table_glob(data_dir, "flow_records"))
    run_keyed_batches(records, f"{work}/contacts", f"{work}/checkpoint", _contacts)
    contacts = read_batches(spark, f"{work}/contacts", MINUTE_CONTACTS).select("src", "dst", "minute")
    return FL.scan_alerts(contacts, min_destinations)


# ---------------------------------------------------------------------------
# Datagrams.

def _landed_packet_stream(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """flow_packets landed into a watched folder, as a stream."""
    packets = read_table(spark, data_dir, "flow_packets")
    watched = f"{work}/watched"
    land_files(spark, table_glob(data_dir, "flow_packets"), packets.schema, watched,
               f"{work}/landing-checkpoint")
    return spark.readStream.schema(packets.schema).parquet(watched)


def packet_window_avg_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, mean and maximum octets per minute over all datagrams, as one
    running complete-mode result."""
    work = work_path(spark, "packet_window_avg_octets")
    flows = PK.record_flows(PK.packet_records(_landed_packet_stream(spark, data_dir, work)))
    result = run_complete(FL.window_octet_stats(flows), f"{work}/result", f"{work}/checkpoint")
    return result.orderBy(F.desc("window_start"))


def _octet_parts(batch: DataFrame) -> DataFrame:
    """What one micro-batch adds to the statistics of each receive minute and window."""
    flows = PK.record_flows(PK.packet_records(PK.with_batch_start(batch), keep=["batch_start"]),
                            keep=["batch_start"])
    return (flows.groupBy("batch_start", FL.window_col().alias("window"))
            .agg(F.sum(F.col("octets").cast("decimal(38,0)")).alias("octets"),
                 F.count("octets").alias("known"), F.max("octets").alias("max_octets"))
            .select("batch_start", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "octets", "known", "max_octets"))


def read_octet_stats(spark: SparkSession, parts_path: str) -> DataFrame:
    """Mean and maximum octets per receive minute and window, from what the
    micro-batches stored: packets of one receive minute may come in several."""
    known = F.sum("known")
    return (read_batches(spark, parts_path, OCTET_PARTS)
            .groupBy("batch_start", "window_start", "window_end")
            .agg(F.when(known > 0, F.sum("octets").cast("double") / known.cast("double")).alias("avg_octets"),
                 F.max("max_octets").alias("max_octets")))


def _stored_packet_batches(spark: SparkSession, data_dir: str, name: str, transform) -> str:
    """Run all stored datagrams through ``transform``; returns the folder of its rows."""
    work = work_path(spark, name)
    run_keyed_batches(_landed_packet_stream(spark, data_dir, work), f"{work}/batches",
                      f"{work}/checkpoint", transform)
    return f"{work}/batches"


def per_batch_octet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum octets per minute window within each one-minute
    receive batch.

    A receive batch holds the packets of one minute of ``received_at``,
    whenever they are processed: no state is carried between micro-batches,
    each stores its sums under its own id, and reading adds them up.  So stored
    packets need no pause of a minute between batches, as a live run makes
    (``start_live_packet_batches``).
    """
    return read_octet_stats(spark, _stored_packet_batches(spark, data_dir, "per_batch_octet_stats", _octet_parts))


def _validity_parts(batch: DataFrame) -> DataFrame:
    return PK.packet_validity(PK.with_batch_start(batch))


def read_packet_validity(spark: SparkSession, parts_path: str) -> DataFrame:
    """The counts of ``packet_validity_per_batch`` from what the micro-batches stored."""
    counts = ["packets", "records", "bad_field_count", "bad_time", "valid"]
    return (read_batches(spark, parts_path, PACKET_VALIDITY).groupBy("batch_start")
            .agg(*[F.sum(name).cast("bigint").alias(name) for name in counts]))


def packet_validity_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute receive batch: packets, records, wrong field counts,
    unreadable start times and valid records.  Runs like
    ``per_batch_octet_stats``."""
    return read_packet_validity(spark, _stored_packet_batches(spark, data_dir, "packet_validity_per_batch", _validity_parts))


__all__ = [
    "land_flow_files", "octet_spikes", "packet_validity_per_batch", "packet_window_avg_octets",
    "per_batch_octet_stats", "repeated_pairs", "repeated_pairs_append", "restart_run", "scan_alerts",
    "stream_console_preview", "window_avg_octets", "window_avg_octets_restart",
    "window_avg_octets_update", "window_flow_counts_append", "window_max_octets",
    "window_octet_stats",
]


def start_live_packet_batches(spark: SparkSession, watched: str, schema, out_path: str,
                              checkpoint: str, transform=None,
                              interval: str = "60 seconds") -> StreamingQuery:
    """Start the live form of the per-batch datagram jobs.

    Watches ``watched`` for datagram files (Parquet, ``schema``) and runs
    ``transform`` (default: the sums that ``read_octet_stats`` reads) on every
    ``interval`` processing-time micro-batch, with no state between batches;
    each batch's rows go to ``out_path/batch=<id>``.  Returns the running
    query; the caller stops it.
    """
    stream = spark.readStream.schema(schema).parquet(watched)
    return (stream.writeStream
            .foreachBatch(batch_sink(out_path, transform or _octet_parts))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the streaming jobs whose final result does not
# depend on batch boundaries.  The complete-mode flow jobs equal their batch
# counterparts in ``quarry.plans.flows``.

_BATCH_START = "make_timestamp((epoch_ms(received_at) // 60000) * 60000000)"
_EVENT_MINUTE = "(epoch_ms(event_time) // 60000) * 60000"

OCTET_SPIKES_SQL = """
WITH record AS (
       SELECT DISTINCT _c0, trim(_c3, ' ') AS start, trim(_c15, ' ') AS octets FROM flow_records),
     minute AS (
       SELECT epoch_ms(TRY_CAST(start AS BIGINT) // 60000 * 60000) AS window_start,
              coalesce(sum(TRY_CAST(octets AS BIGINT)) FILTER (WHERE regexp_full_match(octets, '[0-9]{1,18}')), 0) AS octets
       FROM record WHERE regexp_full_match(start, '[0-9]{1,15}') GROUP BY 1),
     judged AS (
       SELECT *, count(*) OVER hour AS minutes, avg(octets::DOUBLE) OVER hour AS baseline_avg,
              stddev_pop(octets::DOUBLE) OVER hour AS baseline_stddev
       FROM minute WINDOW hour AS (ORDER BY window_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, octets::DECIMAL(38,0) AS octets, baseline_avg, baseline_stddev
FROM judged WHERE minutes >= 10 AND octets > baseline_avg + 3 * baseline_stddev
"""

SCAN_ALERTS_SQL = """
WITH contact AS (
       SELECT DISTINCT trim(_c3, ' ')::BIGINT // 60000 AS minute, trim(_c9, ' ') AS src, trim(_c10, ' ') AS dst FROM flow_records
       WHERE regexp_full_match(trim(_c3, ' '), '[0-9]{1,15}') AND trim(_c9, ' ') <> '' AND trim(_c10, ' ') <> '')
SELECT epoch_ms((minute - i) * 60000) AS window_start, epoch_ms((minute - i + 10) * 60000) AS window_end, src, count(DISTINCT dst) AS destinations
FROM contact, range(10) AS r(i) GROUP BY 1, 2, src HAVING count(DISTINCT dst) >= 20
"""

# Landing changes no record: the folder reads back as the table itself.
LAND_FLOW_FILES_SQL = "SELECT * FROM flow_records"

PACKET_WINDOW_AVG_OCTETS_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*)::BIGINT AS flows, avg(octets)::DOUBLE AS avg_octets, max(octets) AS max_octets
FROM (SELECT {_EVENT_MINUTE} AS ws, octets FROM ({PACKET_FLOWS_SQL}))
GROUP BY ws ORDER BY ws DESC
"""

PER_BATCH_OCTET_STATS_SQL = f"""
SELECT {_BATCH_START} AS batch_start, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end,
       avg(octets)::DOUBLE AS avg_octets, max(octets) AS max_octets
FROM (SELECT received_at, {_EVENT_MINUTE} AS ws, octets FROM ({PACKET_FLOWS_SQL}))
GROUP BY 1, ws
"""

PACKET_VALIDITY_PER_BATCH_SQL = f"""
WITH p AS (SELECT packet_id, {_BATCH_START} AS batch_start FROM flow_packets),
     r AS (SELECT packet_id, field_count, f FROM ({PACKET_FIELDS_SQL})),
     c AS (
       SELECT p.batch_start, count(DISTINCT p.packet_id)::BIGINT AS packets,
              count(r.packet_id)::BIGINT AS records,
              count(*) FILTER (WHERE r.field_count <> 29)::BIGINT AS bad_field_count,
              count(*) FILTER (WHERE r.field_count = 29
                               AND NOT regexp_full_match(coalesce(trim(r.f[4]), ''), '[0-9]{{1,15}}'))
                ::BIGINT AS bad_time
       FROM p LEFT JOIN r ON p.packet_id = r.packet_id GROUP BY p.batch_start)
SELECT batch_start, packets, records, bad_field_count, bad_time,
       records - bad_field_count - bad_time AS valid
FROM c
"""
