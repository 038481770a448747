"""Exporter files into a stored table: copies, damage, restarts; and alerts on its minutes."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows, sql_rows
from quarry.operators import flows as FL
from quarry.sources.flows import CSV_OPTIONS, read_flow_csv
from quarry.streaming import flows as S
from quarry.streaming import ingest
from quarry.streaming.runner import file_count


def _lines(records):
    """Made-up exporter lines of (number, start in ms, source, octets)."""
    return ["".join(",".join([n, "", "", start, *[""] * 5, src, "10.0.0.9", *[""] * 4, octets, *["x"] * 14])) for n, start, src, octets in records]


@pytest.mark.parametrize("files", [1, 7])
def test_table_does_not_depend_on_files_or_restarts(spark, data_dir, tmp_path, files):
    folder, store = tmp_path / "in", str(tmp_path / "store")
    folder.mkdir()
    parts = spark.read.parquet(f"{data_dir}/flow_records.parquet").repartition(files, F.rand(files))
    parts.write.options(**CSV_OPTIONS).csv(str(tmp_path / "staged"))
    staged = sorted((tmp_path / "staged").glob("part-*.csv"))
    # One run for each half of the files; the second run restarts from the checkpoint.
    for half in (staged[:len(staged) // 2], staged[len(staged) // 2:]):
        for path in half:
            (folder / path.name).write_bytes(path.read_bytes())
        table = ingest.ingest_flow_folder(spark, str(folder), store)
    assert_same_rows(rows(table), sql_rows(data_dir, ingest.INGESTED_FLOWS_SQL))
    held = [r.record_seq for r in ingest.read_flow_quarantine(spark, store).collect()]
    bad = "SELECT DISTINCT _c0 FROM flow_records WHERE NOT coalesce(regexp_full_match(trim(_c3, ' '), '[0-9]{1,15}'), false)"
    assert sorted(held) == sorted(r[0] for r in duck(data_dir).execute(bad).fetchall())
    # A run without new files changes nothing.
    assert ingest.ingest_flow_folder(spark, str(folder), store).count() == len(sql_rows(data_dir, ingest.INGESTED_FLOWS_SQL))


def test_torn_quote_costs_one_record(spark, tmp_path):
    good = _lines([("1", "1000", "10.0.0.1", "5"), ("2", " 2000 ", " 10.0.0.2 ", "x"), ("3", "3000", "", " 7 ")])
    torn = '4,,,"4000,,,,,,10.0.0.4'  # damaged on purpose
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([good[0], torn, *good[1:], good[0]]) + "\n")
    store = str(tmp_path / "store")
    ingest.ingest_flow_folder(spark, str(folder), store)
    # The damaged record is sent again, intact; an unreadable one has no number.
    (folder / "b.csv").write_text("\n".join([*_lines([("4", "4000", "10.0.0.4", "9"), ("", "soon", "", "")]), good[1]]) + "\n")
    got = {(r.record_seq, r.src, r.octets) for r in ingest.ingest_flow_folder(spark, str(folder), store).collect()}
    assert got == {("1", "10.0.0.1", 5), ("2", "10.0.0.2", None), ("3", None, 7), ("4", "10.0.0.4", 9)}
    held = ingest.read_flow_quarantine(spark, store).collect()
    assert len(held) == 2 and {r.record_seq for r in held} == {"4", None} and all(r.record for r in held)


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    lines = _lines([(str(i), str(i * 1000), "10.0.0.1", "1") for i in range(20_000)])
    path = tmp_path / "large.csv"
    path.write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(path.stat().st_size // 8))
    try:
        records = read_flow_csv(spark, str(path))
        assert records.select(F.spark_partition_id()).distinct().count() > 4 and records.select("_c0").distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def _close(got, want):
    got, want = sorted(got), sorted(want)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(math.isclose(a, b, rel_tol=1e-9) for g, w in zip(got, want) for a, b in zip(g[3:], w[3:]))


def test_octet_spikes_match_sql(spark, data_dir):
    _close(rows(S.octet_spikes(spark, data_dir)), sql_rows(data_dir, S.OCTET_SPIKES_SQL))


def test_spikes_across_gaps_and_days(spark):
    # Made-up minutes around midnight, with gaps, a flat stretch and sudden peaks.
    start, octets = 1440 * 60 - 50 * 60, {}
    for i in range(200):
        if i % 7 and not 90 < i < 130:
            octets[start + 60 * i] = 10_000 if i in (60, 85, 190) else 100 + i % 3
    totals = spark.createDataFrame(list(octets.items()), "at bigint, n bigint").select(
        F.timestamp_seconds("at").alias("window_start"), F.col("n").cast("decimal(38,0)").alias("octets"))
    want = defaultdict(tuple)
    for at, n in octets.items():
        before = [octets[t] for t in range(at - 3600, at, 60) if t in octets]
        if len(before) >= 10 and n > statistics.fmean(before) + 3 * statistics.pstdev(before):
            want[at] = (n, statistics.fmean(before), statistics.pstdev(before))
    got = {int(r.at): (int(r.octets), r.baseline_avg, r.baseline_stddev)
           for r in FL.octet_spikes(totals).withColumn("at", F.unix_seconds("window_start")).collect()}
    assert got.keys() == want.keys() and len(got) >= 3
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_more_records_take_more_files(spark):
    assert file_count(spark.range(1_000), 8) == 8
    assert file_count(spark.range(1_000), 8, rows_per_file=60) == 17
