"""A stored flow table kept up to date from a folder of exporter files.

Exporters drop headerless CSV files into a watched folder and may send a record
again at any time.  One streaming query reads the files, stores every record
once and sets aside those without a readable start time.  The file sink and the
checkpoint make it exactly-once: after a stop or a failure the same call goes on
where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.records import address
from quarry.functions.times import parse_digits, parse_epoch_millis
from quarry.sources.flows import CSV_OPTIONS, FLOW_COLUMNS, read_flow_csv_stream
from quarry.streaming.runner import disk_state_session, run_streams

#: The stored table: flows and unreadable records lie in two partitions.
STORED = T.StructType([
    T.StructField("record_seq", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("octets", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("readable", T.BooleanType()),
])


def stored_records(records: DataFrame) -> DataFrame:
    """Raw records in the columns of the stored table, each once.

    Records of the same number are copies.  A copy that arrived damaged does not
    stand in for an intact one; records without a number are told apart by their
    whole content.
    """
    readable = parse_epoch_millis("_c3").isNotNull()
    as_text = F.to_csv(F.struct(*FLOW_COLUMNS), CSV_OPTIONS)
    typed = records.select(
        F.col("_c0").alias("record_seq"), parse_epoch_millis("_c3").alias("event_time"), address("_c9").alias("src"),
        address("_c10").alias("dst"), parse_digits("_c15", 18).alias("octets"), F.when(~readable, as_text).alias("record"),
        readable.alias("readable"), F.when(F.col("_c0").isNull(), as_text).alias("unnumbered"))
    return typed.dropDuplicates(["record_seq", "readable", "unnumbered"]).drop("unnumbered")


def start_flow_ingest(spark: SparkSession, folder: str, store: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the table in ``store`` up to date from the files in ``folder``.

    ``store`` also holds the checkpoint.  The default trigger stores what is there
    and ends; ``{"processingTime": "1 minute"}`` goes on watching until stopped.
    The numbers of all records ever stored are remembered on the executors' disks,
    because a copy can come at any time.
    """
    records = read_flow_csv_stream(disk_state_session(spark), folder, max_files_per_trigger)
    return (stored_records(records).writeStream.format("parquet").partitionBy("readable")
            .option("checkpointLocation", f"{store}/checkpoint").trigger(**(trigger or {"availableNow": True}))
            .start(f"{store}/records"))


def _read(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{store}/records")


def read_flow_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored flows: ``record_seq, event_time, src, dst, octets``."""
    return _read(spark, store).where("readable").select("record_seq", "event_time", "src", "dst", "octets")


def read_flow_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Records without a readable start time: ``record_seq`` and the ``record`` as CSV."""
    return _read(spark, store).where("NOT readable").select("record_seq", "record")


def ingest_flow_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Store all records that ``folder`` holds by now; returns the flow table.

    Call it again after more files have come, or after a failure: no record is
    lost or stored twice.
    """
    run_streams(start_flow_ingest(spark, folder, store))
    return read_flow_table(spark, store)


# The table that results from the records, however they were spread over files.
INGESTED_FLOWS_SQL = """
SELECT DISTINCT _c0 AS record_seq, epoch_ms(TRY_CAST(trim(_c3, ' ') AS BIGINT)) AS event_time,
       nullif(trim(_c9, ' '), '') AS src, nullif(trim(_c10, ' '), '') AS dst,
       CASE WHEN regexp_full_match(trim(_c15, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(_c15, ' ') AS BIGINT) END AS octets
FROM flow_records WHERE regexp_full_match(trim(_c3, ' '), '[0-9]{1,15}')
"""
