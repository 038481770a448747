"""Batch flow and datagram jobs against reference SQL and hand-made rows."""

from __future__ import annotations

import datetime

import pytest

from conftest import assert_same_rows, rows, sql_rows
from quarry.operators import flows as FL
from quarry.plans import flows as P
from quarry.sources.flows import FLOW_SCHEMA

EXACT = [
    ("typed_flows", P.typed_flows, P.TYPED_FLOWS_SQL),
    ("invalid_flow_records", P.invalid_flow_records, P.INVALID_FLOW_RECORDS_SQL),
    ("window_flow_counts", P.window_flow_counts, P.WINDOW_FLOW_COUNTS_SQL),
    ("sliding_window_avg_octets", P.sliding_window_avg_octets, P.SLIDING_WINDOW_AVG_OCTETS_SQL),
    ("window_pair_counts", P.window_pair_counts, P.WINDOW_PAIR_COUNTS_SQL),
    ("top_talker_pairs", P.top_talker_pairs, P.TOP_TALKER_PAIRS_SQL),
    ("late_flow_records", P.late_flow_records, P.LATE_FLOW_RECORDS_SQL),
    ("window_max_octets_lexicographic", P.window_max_octets_lexicographic,
     P.WINDOW_MAX_OCTETS_LEXICOGRAPHIC_SQL),
    ("packet_records", P.packet_records, P.PACKET_RECORDS_SQL),
    ("packet_flows", P.packet_flows, P.PACKET_FLOWS_SQL),
    ("source_hour_octets", P.source_hour_octets, P.SOURCE_HOUR_OCTETS_SQL),
    ("late_flow_share_per_minute", P.late_flow_share_per_minute,
     P.LATE_FLOW_SHARE_PER_MINUTE_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same_rows(rows(job(spark, data_dir)), sql_rows(data_dir, sql))


def _record(start, src, dst, octets, seq="0", export="2024-01-01 00:05:00"):
    fields = ["0"] * 30
    fields[0], fields[1], fields[3] = seq, export, start
    fields[9], fields[10], fields[15] = src, dst, octets
    return tuple(fields)


@pytest.fixture()
def small_records(spark):
    # Made-up flows starting at 2024-01-01 00:00:00 UTC.
    data = [
        _record("1704067200000", "192.0.2.1", "192.0.2.2", "900", "1"),
        _record("1704067259999", "192.0.2.1", "192.0.2.2", "1500", "2"),
        _record("1704067260000", "192.0.2.1", "192.0.2.2", "100", "3"),
        _record("1704067261000", "192.0.2.2", "192.0.2.1", "300", "4"),
        _record("1704067262000", "192.0.2.3", "192.0.2.1", "junk", "5"),
        _record("junk", "192.0.2.1", "192.0.2.2", "7", "6"),
    ]
    return spark.createDataFrame(data, FLOW_SCHEMA)


def test_small_windows(small_records):
    flows = FL.typed_flows(small_records)
    t0 = datetime.datetime(2024, 1, 1)
    minute = datetime.timedelta(minutes=1)
    avg = sorted(tuple(r) for r in FL.window_avg_octets(flows).collect())
    assert avg == [(t0, t0 + minute, 1200.0), (t0 + minute, t0 + 2 * minute, 200.0)]
    mx = sorted(tuple(r)[2] for r in FL.window_max_octets(flows).collect())
    assert mx == [300, 1500]
    lex = sorted(tuple(r)[2] for r in FL.window_max_octets(flows, lexicographic=True).collect())
    assert lex == ["300", "900"]
    pairs = sorted(tuple(r) for r in FL.repeated_pairs(flows).collect())
    assert pairs == [(t0 - minute, t0 + minute, "192.0.2.1", "192.0.2.2"),
                     (t0, t0 + 2 * minute, "192.0.2.1", "192.0.2.2")]
    bad = [tuple(r) for r in FL.invalid_flow_records(small_records).collect()]
    assert bad == [("6", "junk")]


def test_late_records(small_records):
    late = sorted(tuple(r)[0] for r in FL.late_flow_records(small_records).collect())
    # Exported at 00:05:00: only flows started more than ten minutes earlier
    # would be late, and none is.
    assert late == []
    relaxed = FL.late_flow_records(small_records, min_lateness_seconds=240.0005).collect()
    assert sorted(r["record_seq"] for r in relaxed) == ["1", "2"]


def test_window_plans_aggregate_before_shuffle(spark, sf_dir):
    plan = P.window_pair_counts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2 and "Expand" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "_c3" in scan and "_c9" in scan and "_c20" not in scan
