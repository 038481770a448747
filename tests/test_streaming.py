"""Streaming jobs: landing, complete mode equals batch, restart, watermarks."""

from __future__ import annotations

import datetime
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows, sql_rows
from quarry.operators import flows as FL
from quarry.plans import flows as PF
from quarry.plans import words as PW
from quarry.sources.flows import FLOW_SCHEMA, read_flow_csv
from quarry.streaming import flows as S
from quarry.streaming.runner import batch_sink, replay_session, run_keyed_batches
from quarry.streaming.words import word_counts_stream_run


def test_landing_round_trip(spark, data_dir):
    landed = S.land_flow_files(spark, data_dir, max_records=1_000)
    assert_same_rows(rows(landed), sql_rows(data_dir, S.LAND_FLOW_FILES_SQL))


def test_landing_file_sizes_and_restart(spark, sf_dir, tmp_path):
    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    S.land_flow_records(spark, sf_dir, folder, checkpoint, max_records=1_000)
    S.land_flow_records(spark, sf_dir, folder, checkpoint, max_records=1_000)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert files
    for name in files:
        with open(os.path.join(folder, name), encoding="utf-8") as handle:
            assert sum(1 for _ in handle) <= 1_000
    total = spark.read.schema(FLOW_SCHEMA).csv(folder).count()
    assert total == sql_rows(sf_dir, "SELECT count(*) FROM flow_records")[0][0]


@pytest.mark.parametrize("name,job,sql", [
    ("window_avg_octets", S.window_avg_octets, PF.WINDOW_AVG_OCTETS_SQL),
    ("window_max_octets", S.window_max_octets, PF.WINDOW_MAX_OCTETS_SQL),
    ("repeated_pairs", S.repeated_pairs, PF.REPEATED_PAIRS_SQL),
    ("window_octet_stats", S.window_octet_stats, PF.WINDOW_OCTET_STATS_SQL),
    ("packet_window_avg_octets", S.packet_window_avg_octets, S.PACKET_WINDOW_AVG_OCTETS_SQL),
])
def test_complete_mode_equals_batch(spark, data_dir, name, job, sql):
    assert_same_rows(rows(job(spark, data_dir)), sql_rows(data_dir, sql))


def test_complete_mode_order(spark, sf_dir):
    got = rows(S.window_avg_octets(spark, sf_dir))
    starts = [r[0] for r in got]
    assert starts == sorted(starts, reverse=True)


def test_restart_reads_every_row_once(spark, sf_dir):
    result, processed = S.restart_run(spark, sf_dir)
    assert processed == sql_rows(sf_dir, "SELECT count(*) FROM flow_records")[0][0]
    assert_same_rows(rows(result), sql_rows(sf_dir, PF.WINDOW_AVG_OCTETS_SQL))


def test_word_counts_stream(spark, sf_dir):
    result, processed = word_counts_stream_run(spark, sf_dir, batch_records=700)
    assert processed == sql_rows(sf_dir, "SELECT count(*) FROM corpus_lines")[0][0]
    assert_same_rows(rows(result), sql_rows(sf_dir, PW.WORD_COUNTS_WHITESPACE_SQL))


def _late_records(spark):
    # Made-up flows: four export minutes whose flows start at 10 s and 20 s,
    # 1200 s, 30 s and 2400 s after the epoch.
    minutes = [(0, [10, 20]), (20, [1200]), (21, [30]), (40, [2400])]
    data = []
    for export_minute, starts in minutes:
        export = (datetime.datetime(1970, 1, 1) + datetime.timedelta(minutes=export_minute))
        for start in starts:
            fields = ["0"] * 30
            fields[1] = export.strftime("%Y-%m-%d %H:%M:%S")
            fields[3] = str(start * 1000)
            fields[9], fields[10], fields[15] = "10.0.0.1", "10.0.0.2", "100"
            data.append(tuple(fields))
    return spark.createDataFrame(data, FLOW_SCHEMA)


def test_late_share_matches_watermark_rule(spark):
    shares = {r[0].minute: (r[1], r[2]) for r in rows(FL.late_flow_share(_late_records(spark)))}
    # Only the flow at 30 s, exported in minute 21 after one at 1200 s, falls
    # behind the watermark (1200 s - 600 s).
    assert shares == {0: (2, 0), 20: (1, 0), 21: (1, 1), 40: (1, 0)}


def test_watermark_modes(spark):
    records = _late_records(spark)
    complete = {r[0]: r[2] for r in rows(FL.window_flow_counts(FL.typed_flows(records)))}
    assert complete[datetime.datetime(1970, 1, 1)] == 3
    update = S.replay_flow_aggregate(spark, records, FL.window_flow_counts, "update")
    last = {r[0]: r[2] for r in rows(S.final_update(update, "window_start", "window_start",
                                                     "window_end", "flows"))}
    assert last[datetime.datetime(1970, 1, 1)] == 2
    assert sorted(last) == [datetime.datetime(1970, 1, 1, 0, m) for m in (0, 20, 40)]
    append = S.replay_flow_aggregate(spark, records, FL.window_flow_counts, "append")
    emitted = sorted(r[0] for r in rows(append.select("window_start")))
    assert emitted == [datetime.datetime(1970, 1, 1, 0, m) for m in (0, 20)]


def _simulate(batches, windows_of, key_of):
    """The watermark rules applied row by row, batch by batch.

    ``batches`` maps export minute to (start_ms, src, dst, octets) rows.
    Returns the undropped rows per (window start, window end, *key) and the
    watermark after the last batch.
    """
    watermark, max_seen, state = None, None, {}
    for minute in sorted(batches):
        for row in batches[minute]:
            key = key_of(row)
            if key is None:
                continue
            for start, end in windows_of(row[0]):
                if watermark is not None and end <= watermark:
                    continue
                state.setdefault((start, end) + key, []).append(row)
        top = max(r[0] for r in batches[minute])
        max_seen = top if max_seen is None else max(max_seen, top)
        watermark = max_seen - 600_000
    return state, watermark


def _field(value, digits):
    t = (value or "").strip(" ")
    return int(t) if t.isascii() and t.isdigit() and len(t) <= digits else None


def _address(value):
    t = (value or "").strip(" ")
    return t or None


def _batches(sf_dir):
    import duckdb
    src = duckdb.connect().execute(
        f"SELECT _c1, _c3, _c9, _c10, _c15 FROM '{sf_dir}/flow_records.parquet'").fetchall()
    batches = {}
    for export, start, src_addr, dst_addr, octets in src:
        ms = _field(start, 15)
        if ms is None:
            continue
        minute = int(datetime.datetime.strptime(export, "%Y-%m-%d %H:%M:%S")
                     .replace(tzinfo=datetime.timezone.utc).timestamp()) // 60
        batches.setdefault(minute, []).append(
            (ms, _address(src_addr), _address(dst_addr), _field(octets, 18)))
    return batches


def _ts(ms):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def _tumbling(t):
    return [(t // 60000 * 60000, t // 60000 * 60000 + 60000)]


def _sliding(t):
    s = t // 60000 * 60000
    return [(s, s + 120000), (s - 60000, s + 60000)]


def test_append_counts_match_simulation(spark, sf_dir):
    state, watermark = _simulate(_batches(sf_dir), _tumbling, lambda r: ())
    want = sorted((_ts(s), _ts(e), len(v)) for (s, e), v in state.items() if e <= watermark)
    assert sorted(rows(S.window_flow_counts_append(spark, sf_dir))) == want


def test_update_average_matches_simulation(spark, sf_dir):
    state, _ = _simulate(_batches(sf_dir), _tumbling, lambda r: ())

    def mean(values):
        known = [r[3] for r in values if r[3] is not None]
        return round(sum(known) / len(known), 6) if known else None

    want = sorted((_ts(s), _ts(e), mean(v)) for (s, e), v in state.items())
    assert sorted(rows(S.window_avg_octets_update(spark, sf_dir))) == want


def test_repeated_pairs_append_match_simulation(spark, sf_dir):
    state, watermark = _simulate(_batches(sf_dir), _sliding,
                                 lambda r: (r[1], r[2]) if r[1] and r[2] else None)
    want = sorted((_ts(s), _ts(e), a, b) for (s, e, a, b), v in state.items()
                  if e <= watermark and len(v) >= 2)
    assert sorted(rows(S.repeated_pairs_append(spark, sf_dir))) == want


def test_receive_minute_over_two_triggers_gives_one_row(spark, sf_dir, tmp_path):
    # A few receive minutes of the stored packets, each split over two files
    # that two micro-batches read.
    packets = spark.read.parquet(f"{sf_dir}/flow_packets.parquet")
    first = packets.agg(F.min("received_at")).first()[0]
    few = packets.where(F.col("received_at") < first + datetime.timedelta(minutes=8))
    folder, watched = str(tmp_path / "table"), str(tmp_path / "watched")
    few.write.parquet(f"{folder}/flow_packets.parquet")
    few.repartition(2).write.parquet(watched)
    stream = spark.readStream.schema(packets.schema).option("maxFilesPerTrigger", 1).parquet(watched)
    for name, parts, read, job in [
            ("octets", S._octet_parts, S.read_octet_stats, S.per_batch_octet_stats),
            ("validity", S._validity_parts, S.read_packet_validity, S.packet_validity_per_batch)]:
        out = str(tmp_path / name)
        run_keyed_batches(stream, out, str(tmp_path / f"{name}-checkpoint"), parts)
        assert sorted(os.listdir(out)) == ["batch=0", "batch=1"]
        whole = rows(job(spark, folder))
        assert whole
        assert_same_rows(rows(read(spark, out)), whole)
        # A retried batch replaces its own rows.
        again = spark.read.parquet(f"{out}/batch=1").collect()
        schema = spark.read.parquet(f"{out}/batch=1").schema
        batch_sink(out)(spark.createDataFrame(again, schema), 1)
        assert_same_rows(rows(read(spark, out)), whole)


def test_per_batch_jobs(spark, sf_dir):
    assert_same_rows(rows(S.packet_validity_per_batch(spark, sf_dir)),
                     sql_rows(sf_dir, S.PACKET_VALIDITY_PER_BATCH_SQL))
    assert_same_rows(rows(S.per_batch_octet_stats(spark, sf_dir)),
                     sql_rows(sf_dir, S.PER_BATCH_OCTET_STATS_SQL))


def test_checkpoint_dir_is_read_from_session(spark):
    from quarry.session import checkpoint_root
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_merged_replay_equals_minute_replay(spark):
    records = _late_records(spark)
    merged = S.replay_flow_aggregate(spark, records, FL.window_flow_counts, "append")
    plain = S.replay_flow_aggregate(spark, records, FL.window_flow_counts, "append",
                                    merge_quiet_minutes=False)
    assert sorted(rows(merged.drop("batch"))) == sorted(rows(plain.drop("batch")))
    # Busy minutes split over several staged files replay the same way.
    split = S.replay_flow_aggregate(spark, records, FL.window_flow_counts, "append",
                                    merge_quiet_minutes=False, rows_per_file=1)
    assert sorted(rows(split.drop("batch"))) == sorted(rows(plain.drop("batch")))


def test_stage_by_minute_splits_busy_minutes(spark, tmp_path):
    from quarry.streaming.runner import stage_by_minute, staged_minutes
    df = spark.createDataFrame([(i, i % 2) for i in range(40)], "v bigint, m bigint")
    staging = str(tmp_path / "staged")
    # Tiny buckets would be merged back by adaptive coalescing; large ones are not.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stage_by_minute(df, "m", staging, rows_per_file=5)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [m for m, _ in staged_minutes(spark, staging, "m")] == [0, 1]
    files = [f for f in os.listdir(tmp_path / "staged" / "m=0") if f.startswith("part-")]
    assert len(files) > 1
    assert spark.read.parquet(staging).count() == 40


def test_console_preview_prints_and_returns_table(spark, sf_dir, capfd):
    result = rows(S.stream_console_preview(spark, sf_dir, num_rows=5))
    assert_same_rows(result, sql_rows(sf_dir, PF.WINDOW_AVG_OCTETS_SQL))
    printed = capfd.readouterr().out
    assert "window_start" in printed and "only showing top 5 rows" in printed


def test_live_packet_batches(spark, sf_dir, tmp_path):
    packets = spark.read.parquet(f"{sf_dir}/flow_packets.parquet")
    first = packets.agg(F.min("received_at")).first()[0]
    few = packets.where(F.col("received_at") < first + datetime.timedelta(minutes=5))
    watched = str(tmp_path / "watched")
    few.write.parquet(watched)
    out = str(tmp_path / "out")
    query = S.start_live_packet_batches(spark, watched, packets.schema, out,
                                        str(tmp_path / "checkpoint"), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    live = rows(S.read_octet_stats(spark, out))
    folder = tmp_path / "table"
    few.write.parquet(str(folder / "flow_packets.parquet"))
    assert sorted(live) == sorted(rows(S.per_batch_octet_stats(spark, str(folder))))


def _flow(seq, export, start, src, dst, octets, last="x"):
    """A made-up flow record; ``export`` and ``start`` are minutes of one day."""
    row = [None] * 30
    row[0], row[1] = str(seq), f"2024-01-01 {export // 60:02d}:{export % 60:02d}:00"
    row[3], row[9], row[10], row[15], row[29] = str(1704067200000 + start * 60_000), src, dst, octets, last
    return tuple(row)


def _store_flows(spark, folder, rows):
    (spark.createDataFrame(rows, ", ".join(f"_c{i} string" for i in range(30))).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/flow_records.parquet"))


def test_streams_answer_from_the_current_table(spark, tmp_path):
    folder = str(tmp_path)
    for octets in ("500", "900"):
        _store_flows(spark, folder, [_flow(1, 5, 5, "a", "b", octets)])
        # A copy beside the table is not part of it.
        spark.read.parquet(f"{folder}/flow_records.parquet").write.mode("overwrite").parquet(f"{folder}/flow_records.parquet.old")
        assert [r.max_octets for r in S.window_max_octets(spark, folder).collect()] == [int(octets)]


def test_landing_keeps_line_breaks(spark, tmp_path):
    rows = [_flow(i, 5, 5, "a", "b", "1", text) for i, text in enumerate(["x\ny", 'q"\\', "", "plain", None])]
    _store_flows(spark, str(tmp_path), rows)
    assert sorted(map(tuple, S.land_flow_files(spark, str(tmp_path)).collect()), key=lambda r: r[0]) == rows


def test_flows_without_address_move_the_watermark(spark, tmp_path):
    rows = [_flow(1, 1, 1, "a", "b", "1"), _flow(2, 1, 1, "a", "b", "1"), _flow(3, 30, 30, "a", None, "1"), _flow(4, 31, 31, "a", None, "1")]
    _store_flows(spark, str(tmp_path), rows)
    assert len(S.repeated_pairs_append(spark, str(tmp_path)).collect()) == 2


def _flows_with_late_ones(spark):
    """Made up: each minute brings a flow of its own and, from minute 12 on, one that
    is too late for its minute and for the first of its two-minute windows."""
    return spark.createDataFrame([_flow(m, m, start, "a", "b", octets) for m in range(40)
                                  for start, octets in ((m, "1"), (m - 12, "100")) if start >= 0], FLOW_SCHEMA)


def test_replay_takes_few_batches_however_long_the_period(spark):
    replayed = rows(S.replay_flow_aggregate(spark, _flows_with_late_ones(spark), FL.window_pair_counts, "append"))
    first = datetime.datetime(2024, 1, 1)
    assert (sorted((r[0], r[4]) for r in replayed)
            == [(first + datetime.timedelta(minutes=m), 1 if m < 0 else 3) for m in range(-1, 28)])
    assert max(r[5] for r in replayed) <= S.REPLAY_STEPS


def test_replay_stages_only_what_flows_are_made_of(spark):
    name = f"narrow_replay_{uuid.uuid4().hex}"
    S.replay_flow_aggregate(spark, _flows_with_late_ones(spark), FL.window_avg_octets, "update", name)
    watched = glob.glob(spark.conf.get("spark.checkpoint.dir").removeprefix("file:") + f"/quarry/{name}-*/watched")
    staged = spark.read.option("recursiveFileLookup", "true").parquet(*watched)
    assert staged.columns == [*FL.TYPED_FIELDS, FL.CLOSED_UNTIL]
    assert staged.count() == 68


def test_replay_stages_only_the_fields_asked_for(spark):
    # Made-up odd records: one sent twice, one without a number, and one without addresses and octets.
    odd = [_flow(900, 3, 3, "a", "b", "7")] * 2 + [(None, *_flow(0, 4, 4, "a", "b", "x")[1:]), _flow(901, 5, 5, None, "", None)]
    records = _flows_with_late_ones(spark).union(spark.createDataFrame(odd, FLOW_SCHEMA))
    for build, fields in ((FL.window_flow_counts, ["_c3"]), (FL.window_pair_counts, ["_c3", "_c9", "_c10"]),
                          (FL.window_avg_octets, ["_c3", "_c15"])):
        name = f"fields_{uuid.uuid4().hex}"
        some = rows(S.replay_flow_aggregate(spark, records, build, "append", name, fields=fields))
        assert_same_rows(some, rows(S.replay_flow_aggregate(spark, records, build, "append")))
        watched = glob.glob(spark.conf.get("spark.checkpoint.dir").removeprefix("file:") + f"/quarry/{name}-*/watched")
        staged = spark.read.option("recursiveFileLookup", "true").parquet(*watched)
        assert staged.columns == [*fields, FL.CLOSED_UNTIL]


def test_replay_parses_export_times_once(spark):
    # Made-up export times: two of one minute, and some that no clock or calendar shows.
    times = ["2024-01-01 00:03:00", "2024-01-01 00:03:59", "2024-01-01 00:03:60", "2024-01-01 24:00:00", "2024-02-30 00:03:00",
             "2024-01-01 00:03", " 2024-01-01 00:03:00", "", None]
    flow = _flow(0, 0, 0, "a", "b", "1")
    records = spark.createDataFrame([(str(i), time, *flow[2:]) for i, time in enumerate(times)], FLOW_SCHEMA)
    exported = S._exported_records(records)
    assert [r[0] for r in rows(exported.select("_minute"))] == ["2024-01-01 00:03"] * 2
    for merged in (True, False):
        updates = S.replay_flow_aggregate(spark, records, FL.window_flow_counts, "update", merge_quiet_minutes=merged)
        assert [r[0] for r in rows(updates.select("flows"))] == [2]
    minutes = exported.where("_minute IS NOT NULL").groupBy("_minute").count()
    assert minutes._jdf.queryExecution().optimizedPlan().toString().count("yyyy-MM-dd HH:mm:ssX") == 1


def test_replayed_averages_leave_late_flows_out(spark):
    batches = S.replay_flow_aggregate(spark, _flows_with_late_ones(spark), FL.window_avg_octets, "update")
    assert [r[0] for r in rows(S.final_update(batches, "window_start", "avg_octets"))] == [1.0] * 40
    assert batches.agg(F.max("batch")).first()[0] <= S.REPLAY_STEPS


def test_replay_keeps_small_state_in_few_partitions(spark):
    name = f"small_state_{uuid.uuid4().hex}"
    S.replay_flow_aggregate(spark, _flows_with_late_ones(spark), FL.window_flow_counts, "append", name)
    state = glob.glob(spark.conf.get("spark.checkpoint.dir").removeprefix("file:") + f"/quarry/{name}-*/checkpoint/state/0/[0-9]*")
    assert len(state) == 1
    # Larger steps get more, up to the number that the application names.
    assert [replay_session(spark, n).conf.get("spark.sql.shuffle.partitions") for n in (0, 120_000, 9_000_000)] == ["1", "3", "8"]


def test_replayed_counts_leave_late_flows_out(spark):
    counts = S.replay_flow_aggregate(spark, _flows_with_late_ones(spark), FL.window_flow_counts, "append")
    assert [r[0] for r in rows(counts.select("flows"))] == [1] * 29
    assert counts.agg(F.max("batch")).first()[0] <= S.REPLAY_STEPS


def test_landed_files_stay_small(spark, sf_dir):
    for least in (None, 8):
        counts = [r["count"] for r in read_flow_csv(spark, S._landing(spark, sf_dir, least, max_records=600), multi_line=True)
                  .groupBy(F.input_file_name()).count().collect()]
        assert len(counts) > 8 and max(counts) <= 600 and sum(counts) == 10_099
