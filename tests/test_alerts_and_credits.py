"""Scan alerts, billing rates, line credits, undone edits and spelling: reference SQL and made-up rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, rows, sql_rows
from quarry.operators import flows as FL, wiki as WK, words as W
from quarry.plans import flows, wiki, words
from quarry.sources.flows import FLOW_SCHEMA
from quarry.sources.xml import PAGE
from quarry.streaming import flows as streams

JOBS = {
    "billing": (flows.interface_billing_rates, flows.INTERFACE_BILLING_RATES_SQL),
    "authorship": (wiki.text_authorship, wiki.TEXT_AUTHORSHIP_SQL),
    "scans": (streams.scan_alerts, streams.SCAN_ALERTS_SQL),
    "spelling": (words.spelling_suggestions, words.SPELLING_SUGGESTIONS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = JOBS[name]
    assert_same_rows(rows(job(spark, data_dir)), sql_rows(data_dir, sql))


def test_line_credits_of_made_up_pages(spark):
    def page(page_id, *revisions):
        return page_id, "P", [(i, f"2020-01-01T00:00:{i:02d}Z", (who, None, None), None, text) for i, (who, text) in enumerate(revisions)][::-1]

    pages = [page(1, (1, "a\nb"), (2, "b\n\nx"), (None, "a\nb\n \t\nc\nc"), (3, "a\nc\nc\né𝄞\nb\n")), page(2, (1, "a"), (2, None)), page(3, (None, "q\r\nq"))]
    got = rows(WK.text_authorship(spark.createDataFrame(pages + pages[:1] + [(4, "P", []), (5, "P", None)], PAGE)))
    assert_same_rows(got, [(1, 1, 2, 2), (1, None, 2, 2), (1, 3, 1, 2), (3, None, 2, 3)])


def _ranked_right(edits):
    """Share of pairs of an undone edit and another in which the undone one has the higher risk."""
    undone, others = ([r[3] for r in edits if r[2] is flag] for flag in (True, False))
    return sum((a > b) + (a == b) / 2 for a in undone for b in others) / (len(undone) * len(others))


def test_undone_edits_have_higher_risk(spark, data_dir):
    got = rows(wiki.edit_undo_risk(spark, data_dir))
    assert_same_rows([r[:3] for r in got], sql_rows(data_dir, wiki.UNDONE_EDITS_SQL))
    assert all(0 <= r[3] <= 1 for r in got)
    if sum(r[2] for r in got) >= 20:
        assert _ranked_right(got) >= 0.8


def test_risk_ignores_what_happens_later_to_a_page(spark):
    def page(page_id, texts):
        return page_id, "P", [(i, f"2020-01-01T00:00:{i:02d}Z", (i % 3 or None, None, None), None, text) for i, text in enumerate(texts)]

    others = [page(i, ["a b", "", "a b", "a b c"]) for i in range(2, 30)]
    risks = []
    for later in ([], ["start", "x"]):
        edits = WK.undone_edits(spark.createDataFrame([page(1, ["start", "more", "spam"] + later), *others], PAGE))
        risks.append({r.revision_id: (r.was_undone, r.risk) for r in WK.edit_undo_risk(edits).where("page_id = 1").collect()})
    before, after = risks
    assert [before[i][1] for i in range(3)] == [after[i][1] for i in range(3)]
    assert [before[i][0] for i in range(3)] == [False] * 3 and [after[i][0] for i in range(5)] == [False, True, True, False, False]


def test_billing_leaves_out_the_busiest_intervals(spark):
    def flow(seq, interval, octets, **ends):
        values = {"_c0": str(seq), "_c3": f" {interval * 300_000 + 7} ", "_c15": str(octets), "_c12": ends.get("into"), "_c13": ends.get("out")}
        return tuple(values.get(name) for name in FLOW_SCHEMA.names)

    made_up = [flow(i, i, 300 * (i + 1), into="a", out=" b ") for i in range(20)] + [flow(99, 300, 0, into="a", out=" "), flow(98, 5, "x", into="c")]
    got = rows(FL.interface_billing_rates(spark.createDataFrame(made_up * 2, FLOW_SCHEMA)))
    # Of 20 intervals with traffic, the 14 busiest are not billed.
    assert [(r[0], str(r[1]), *r[2:]) for r in sorted(got)] == [("a", "1970-01-01", 48.0, 0.0, 48.0), ("a", "1970-01-02", 0.0, 0.0, 0.0), ("b", "1970-01-01", 0.0, 48.0, 48.0)]


def test_scan_windows_equal_plain_counting(spark):
    contacts = [("s", f"d{i * i % 7}", 100 + i * i % 31) for i in range(60)] + [("t", f"d{i}", 5) for i in range(3)] + [("u", "d", m) for m in range(40)]
    want = {}
    for src, dst, minute in contacts:
        for start in range(minute - 3, minute + 1):
            want.setdefault((start * 60, (start + 4) * 60, src), set()).add(dst)
    found = FL.scan_alerts(spark.createDataFrame(contacts * 2, "src string, dst string, minute bigint"), min_destinations=3, minutes=4)
    got = rows(found.selectExpr("unix_seconds(window_start)", "unix_seconds(window_end)", "src", "destinations"))
    assert_same_rows(got, [(*key, len(dsts)) for key, dsts in want.items() if len(dsts) >= 3])


def test_spelling_knows_every_kind_of_edit(spark):
    counts = [("word", 100), ("wrod", 10), ("wordy", 9), ("wor", 1), ("ward", 2), ("sword", 11), ("wodr", 1), ("wardy", 1), ("aaaa", 50), ("aaa", 5), ("aaaaa", 5), ("baaa", 50)]
    got = rows(W.spelling_suggestions(spark.createDataFrame(counts, "word string, count bigint")))
    assert_same_rows(got, [("wrod", 10, "word", 100), ("wordy", 9, "word", 100), ("wor", 1, "word", 100), ("ward", 2, "word", 100),
                           ("wodr", 1, "word", 100), ("aaa", 5, "aaaa", 50), ("aaaaa", 5, "aaaa", 50)])
