"""Flow export CSV: the declared 30-column schema and its readers/writers.

Flow exports are headerless CSV with thirty positional string fields.  The
schema is declared (never inferred) so a stream can start on an empty folder
and every file is read the same way.  Null and empty fields stay apart: null
is written as an empty field and the empty string as ``""``, and spaces are
kept, so records survive a landing round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLOW_COLUMNS = [f"_c{i}" for i in range(30)]

FLOW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FLOW_COLUMNS])

# Options shared by the CSV reader and writer so a round trip is exact.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field is handed over as the null marker and a
# quoted empty field as the empty string.  The marker is a control-character
# string that never occurs as a whole field, so only unquoted empty fields
# become null.
NULL_MARKER = "\u0001null\u0001"

READ_OPTIONS = {**CSV_OPTIONS, "mode": "PERMISSIVE", "nullValue": NULL_MARKER, "emptyValue": ""}


def _read_options(multi_line: bool) -> dict[str, str]:
    return {**READ_OPTIONS, "multiLine": str(multi_line).lower()}


def read_flow_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Flow CSV files as a batch DataFrame of ``_c0`` .. ``_c29``.

    Each line is a record, so a quote that is never closed spoils its own record
    only, and several tasks share a large file.  Files whose fields may hold line
    breaks, such as those this library lands, need ``multi_line``.
    """
    return spark.read.schema(FLOW_SCHEMA).options(**_read_options(multi_line)).csv(path)


def read_flow_csv_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None,
                         recursive: bool = False, multi_line: bool = False) -> DataFrame:
    """Flow CSV files arriving in a folder, as a streaming DataFrame.

    ``multi_line`` is as in ``read_flow_csv``.
    With ``recursive`` files in sub-folders count too, so a whole folder of
    files can be published at once with one rename.
    """
    reader = spark.readStream.schema(FLOW_SCHEMA).options(**_read_options(multi_line))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)
