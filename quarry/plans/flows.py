"""Batch network-flow jobs over ``flow_records`` and ``flow_packets``.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the two tables.
Streaming forms of the windowed jobs are in ``quarry.streaming.flows``; both
use the same operators, so a finished stream and the batch job agree.
``*_SQL`` constants restate the results in DuckDB SQL over views named
``flow_records`` and ``flow_packets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import flows as FL
from quarry.operators import packets as PK
from quarry.session import work_path
from quarry.sources.sinks import materialize
from quarry.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_packets")


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.typed_flows(records(spark, data_dir))


def typed_flows(spark: SparkSession, data_dir: str, table_path: str | None = None,
                quarantine_path: str | None = None) -> DataFrame:
    """Typed flows stored as a table; unreadable start times quarantined."""
    work = work_path(spark, "typed_flows")
    raw = records(spark, data_dir)
    (FL.invalid_flow_records(raw).write.mode("overwrite")
     .parquet(quarantine_path or f"{work}/quarantine"))
    return materialize(FL.typed_flows(raw), table_path or f"{work}/flows")


def invalid_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose start time cannot be read."""
    return FL.invalid_flow_records(records(spark, data_dir))


def window_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records per one-minute window."""
    return FL.window_flow_counts(flows(spark, data_dir))


def sliding_window_avg_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean octets per two-minute window sliding by one minute."""
    return FL.window_avg_octets(flows(spark, data_dir), FL.TWO_MINUTES, FL.MINUTE)


def window_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per directed pair in two-minute windows sliding by one minute."""
    return FL.window_pair_counts(flows(spark, data_dir))


def top_talker_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k directed pairs with the most flows."""
    return FL.top_talker_pairs(flows(spark, data_dir), k)


def late_flow_records(spark: SparkSession, data_dir: str, min_lateness_seconds: float = 600) -> DataFrame:
    """Records exported more than ten minutes after their flow started."""
    return FL.late_flow_records(records(spark, data_dir), min_lateness_seconds)


def window_max_octets_lexicographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the greatest octet value compared as text."""
    return FL.window_max_octets(flows(spark, data_dir), lexicographic=True)


def packet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datagram records with their field count and validity."""
    return PK.packet_records(packets(spark, data_dir))


def packet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flows from the valid datagram records."""
    return PK.packet_flows(packets(spark, data_dir))


def late_flow_share_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per export minute and how many a ten-minute watermark drops."""
    return FL.late_flow_share(records(spark, data_dir))


def source_hour_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and octets per source address and UTC hour."""
    return FL.source_hour_octets(flows(spark, data_dir))


def interface_billing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 95th-percentile traffic rate of every router interface, as networks bill it."""
    return FL.interface_billing_rates(records(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_MS = "CASE WHEN regexp_full_match(trim(_c3), '[0-9]{1,15}') THEN CAST(trim(_c3) AS BIGINT) END"
_OCT = "CASE WHEN regexp_full_match(trim(_c15), '[0-9]{1,18}') THEN CAST(trim(_c15) AS BIGINT) END"

FLOWS_SQL = f"""
SELECT _c0 AS record_seq, ms, make_timestamp(ms * 1000) AS event_time,
       nullif(trim(_c9), '') AS src, nullif(trim(_c10), '') AS dst, {_OCT} AS octets, _c1
FROM (SELECT *, {_MS} AS ms FROM flow_records) WHERE ms IS NOT NULL
"""

_W1 = "make_timestamp((ms // 60000) * 60000000)"


def _sliding(select: str, group: str, where: str = "TRUE") -> str:
    return f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 120000) * 1000) AS window_end,
       {select}
FROM (SELECT *, unnest([(ms // 60000) * 60000, (ms // 60000) * 60000 - 60000]) AS ws
      FROM ({FLOWS_SQL}) WHERE {where})
GROUP BY ws{group}
"""


TYPED_FLOWS_SQL = f"SELECT record_seq, event_time, src, dst, octets FROM ({FLOWS_SQL})"

INVALID_FLOW_RECORDS_SQL = f"""
SELECT _c0 AS record_seq, _c3 AS raw_start FROM flow_records WHERE ({_MS}) IS NULL
"""

WINDOW_FLOW_COUNTS_SQL = f"""
SELECT {_W1} AS window_start, {_W1} + INTERVAL 60 SECOND AS window_end, count(*)::BIGINT AS flows
FROM ({FLOWS_SQL}) GROUP BY 1, 2
"""

WINDOW_AVG_OCTETS_SQL = f"""
SELECT {_W1} AS window_start, {_W1} + INTERVAL 60 SECOND AS window_end,
       avg(octets)::DOUBLE AS avg_octets
FROM ({FLOWS_SQL}) GROUP BY 1, 2 ORDER BY 1 DESC
"""

WINDOW_MAX_OCTETS_SQL = f"""
SELECT {_W1} AS window_start, {_W1} + INTERVAL 60 SECOND AS window_end, max(octets) AS max_octets
FROM ({FLOWS_SQL}) GROUP BY 1, 2 ORDER BY 1 DESC
"""

WINDOW_MAX_OCTETS_LEXICOGRAPHIC_SQL = f"""
SELECT {_W1} AS window_start, {_W1} + INTERVAL 60 SECOND AS window_end,
       max(CAST(octets AS VARCHAR)) AS max_octets
FROM ({FLOWS_SQL}) GROUP BY 1, 2
"""

WINDOW_OCTET_STATS_SQL = f"""
SELECT {_W1} AS window_start, {_W1} + INTERVAL 60 SECOND AS window_end,
       count(*)::BIGINT AS flows, avg(octets)::DOUBLE AS avg_octets, max(octets) AS max_octets
FROM ({FLOWS_SQL}) GROUP BY 1, 2
"""

SLIDING_WINDOW_AVG_OCTETS_SQL = _sliding("avg(octets)::DOUBLE AS avg_octets", "")

WINDOW_PAIR_COUNTS_SQL = _sliding("src, dst, count(*)::BIGINT AS flows", ", src, dst",
                                  "src IS NOT NULL AND dst IS NOT NULL")

REPEATED_PAIRS_SQL = f"""
SELECT window_start, window_end, src, dst FROM ({WINDOW_PAIR_COUNTS_SQL}) WHERE flows >= 2
"""

TOP_TALKER_PAIRS_SQL = f"""
SELECT src, dst, count(*)::BIGINT AS flows FROM ({FLOWS_SQL})
WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src, dst ORDER BY flows DESC, src, dst LIMIT 10
"""

LATE_FLOW_RECORDS_SQL = f"""
SELECT record_seq, event_time, export_time,
       (epoch_us(export_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM (SELECT *, try_strptime(_c1, '%Y-%m-%d %H:%M:%S') AS export_time FROM ({FLOWS_SQL}))
WHERE export_time IS NOT NULL
  AND (epoch_us(export_time) - epoch_us(event_time)) / 1e6 > 600
"""

PACKET_LINES_SQL = """
SELECT packet_id, received_at::TIMESTAMP AS received_at, sender,
       generate_subscripts(lines, 1) AS record_no,
       unnest(lines) AS record
FROM (SELECT *, list_filter(string_split(replace(payload, chr(0), ''), chr(10)),
                            lambda l: l <> '') AS lines FROM flow_packets)
"""

PACKET_FIELDS_SQL = f"""
SELECT *, CASE WHEN stripped = '' THEN 0 ELSE len(string_split(stripped, ',')) END AS field_count,
       string_split(stripped, ',') AS f
FROM (SELECT *, regexp_replace(record, ',+$', '') AS stripped FROM ({PACKET_LINES_SQL}))
"""

PACKET_RECORDS_SQL = f"""
SELECT packet_id, record_no::BIGINT AS record_no, record, field_count::BIGINT AS field_count,
       field_count = 29 AS is_valid
FROM ({PACKET_FIELDS_SQL})
"""

PACKET_FLOWS_SQL = f"""
SELECT packet_id, record_no::BIGINT AS record_no, received_at,
       make_timestamp(CAST(trim(f[4]) AS BIGINT) * 1000) AS event_time,
       nullif(trim(f[10]), '') AS src, nullif(trim(f[11]), '') AS dst,
       CASE WHEN regexp_full_match(trim(f[16]), '[0-9]{{1,18}}') THEN CAST(trim(f[16]) AS BIGINT) END
         AS octets
FROM ({PACKET_FIELDS_SQL})
WHERE field_count = 29 AND regexp_full_match(trim(f[4]), '[0-9]{{1,15}}')
"""

SOURCE_HOUR_OCTETS_SQL = f"""
SELECT make_timestamp((ms // 3600000) * 3600000000) AS hour_start, src,
       count(*)::BIGINT AS flows, sum(octets)::DECIMAL(38,0) AS octets
FROM ({FLOWS_SQL}) WHERE src IS NOT NULL GROUP BY 1, src
"""

LATE_FLOW_SHARE_PER_MINUTE_SQL = f"""
WITH t AS (
  SELECT *, make_timestamp((epoch_ms(try_strptime(_c1, '%Y-%m-%d %H:%M:%S')) // 60000) * 60000000)
              AS export_minute
  FROM ({FLOWS_SQL}) WHERE try_strptime(_c1, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), m AS (
  SELECT export_minute,
         max(max(event_time)) OVER (ORDER BY export_minute
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 600 SECOND AS wm
  FROM t GROUP BY export_minute
)
SELECT t.export_minute, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE {_W1} + INTERVAL 60 SECOND <= m.wm)::BIGINT AS dropped,
       (count(*) FILTER (WHERE {_W1} + INTERVAL 60 SECOND <= m.wm))::DOUBLE / count(*) AS dropped_share
FROM t JOIN m USING (export_minute) GROUP BY t.export_minute
"""

INTERFACE_BILLING_RATES_SQL = """
WITH record AS (SELECT DISTINCT _c0, trim(_c3, ' ') AS ms, trim(_c12, ' ') AS input, trim(_c13, ' ') AS output, trim(_c15, ' ') AS octets FROM flow_records),
     flow AS (SELECT ms::BIGINT // 300000 AS slot, octets::BIGINT AS octets, input, output FROM record
              WHERE regexp_full_match(ms, '[0-9]{1,15}') AND regexp_full_match(octets, '[0-9]{1,18}')),
     side AS (SELECT input AS interface, slot, octets AS received, 0 AS sent FROM flow UNION ALL SELECT output, slot, 0, octets FROM flow),
     active AS (SELECT DISTINCT interface, slot // 288 AS day FROM side WHERE interface <> ''),
     slots AS (SELECT interface, day, day * 288 + i AS slot FROM active, range(288) AS r(i)),
     rate AS (SELECT interface, day, slot, coalesce(sum(received), 0)::DOUBLE * 8 / 300 AS received, coalesce(sum(sent), 0)::DOUBLE * 8 / 300 AS sent
              FROM slots LEFT JOIN side USING (interface, slot) GROUP BY ALL)
SELECT interface, DATE '1970-01-01' + day::INTEGER AS day, list_sort(list(received))[274] AS in_bps, list_sort(list(sent))[274] AS out_bps,
       greatest(in_bps, out_bps) AS billed_bps
FROM rate GROUP BY interface, day
"""
