"""Running word counts over a corpus that arrives as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.words import word_counts
from quarry.session import work_path
from quarry.sources.tables import read_table, table_glob
from quarry.streaming.runner import batch_sink, disk_state_session, land_files, latest_values, read_batches, run_with_restart
from quarry.streaming.schemas import WORD_COUNT


#: Files that the corpus is landed in at least, so that it arrives in parts.
LANDED_FILES = 8


def word_counts_stream(spark: SparkSession, data_dir: str, batch_records: int = 1_000_000,
                       tokenizer: str = "whitespace") -> DataFrame:
    """White-space word counts as a checkpointed stream.

    The corpus lines are landed as files of at most ``batch_records`` rows.
    The query is stopped after its first file and restarted from its
    checkpoint for all others; the final table equals the batch word count,
    whatever the batch boundaries.  The counts live on the executors' disks, and
    each micro-batch stores only those it changed.
    """
    result, _ = word_counts_stream_run(spark, data_dir, batch_records, tokenizer)
    return result


def word_counts_stream_run(spark: SparkSession, data_dir: str, batch_records: int = 1_000_000,
                           tokenizer: str = "whitespace") -> tuple[DataFrame, int]:
    """``word_counts_stream`` plus the number of lines the runs processed."""
    work = work_path(spark, "word_counts_stream")
    schema = read_table(spark, data_dir, "corpus_lines").schema
    land_files(spark, table_glob(data_dir, "corpus_lines"), schema, f"{work}/landing",
               f"{work}/landing-checkpoint", max_records=batch_records, files=LANDED_FILES)

    session = disk_state_session(spark)

    def open_stream(max_files: int | None) -> DataFrame:
        reader = session.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return word_counts(reader.parquet(f"{work}/landing").select("line"), tokenizer)

    rows = run_with_restart(open_stream, batch_sink(f"{work}/counts"), f"{work}/checkpoint", "update")
    return latest_values(read_batches(spark, f"{work}/counts", WORD_COUNT), ["word"]), rows
