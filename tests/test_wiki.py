"""Wiki revision jobs against reference SQL, hand-made pages and export checks."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows, norm, rows, sql_rows
from quarry.operators import wiki as WK
from quarry.plans import wiki as P
from quarry.sources.xml import PAGE

EXACT = [
    ("flatten_revisions", P.flatten_revisions, P.FLATTEN_REVISIONS_SQL),
    ("count_minor_revisions", P.count_minor_revisions, P.COUNT_MINOR_REVISIONS_SQL),
    ("revision_link_counts", P.revision_link_counts, P.REVISION_LINK_COUNTS_SQL),
    ("latest_revision_per_page", P.latest_revision_per_page, P.LATEST_REVISION_PER_PAGE_SQL),
    ("pages_with_few_links", P.pages_with_few_links, P.PAGES_WITH_FEW_LINKS_SQL),
    ("link_count_histogram", P.link_count_histogram, P.LINK_COUNT_HISTOGRAM_SQL),
    ("repeat_contributors", P.repeat_contributors, P.REPEAT_CONTRIBUTORS_SQL),
    ("repeat_contributor_revisions", P.repeat_contributor_revisions,
     P.REPEAT_CONTRIBUTOR_REVISIONS_SQL),
    ("repeat_contributor_timeline", P.repeat_contributor_timeline,
     P.REPEAT_CONTRIBUTOR_TIMELINE_SQL),
    ("contributor_revision_counts", P.contributor_revision_counts,
     P.CONTRIBUTOR_REVISION_COUNTS_SQL),
    ("top_contributors", P.top_contributors, P.TOP_CONTRIBUTORS_SQL),
    ("anonymous_edit_counts", P.anonymous_edit_counts, P.ANONYMOUS_EDIT_COUNTS_SQL),
    ("unparsable_revision_times", P.unparsable_revision_times, P.UNPARSABLE_REVISION_TIMES_SQL),
    ("newest_revisions", P.newest_revisions, P.NEWEST_REVISIONS_SQL),
    ("revisions_per_month", P.revisions_per_month, P.REVISIONS_PER_MONTH_SQL),
    ("link_hosts", P.link_hosts, P.LINK_HOSTS_SQL),
    ("contributor_sessions", P.contributor_sessions, P.CONTRIBUTOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same_rows(rows(job(spark, data_dir)), sql_rows(data_dir, sql))


def _rev(rid, ts, cid=None, user=None, ip=None, minor=None, text=None, contributor=True):
    c = {"id": cid, "username": user, "ip": ip} if contributor else None
    return {"id": rid, "timestamp": ts, "contributor": c, "minor": minor, "text": text}


@pytest.fixture()
def small_pages(spark):
    # Made-up pages: five one-revision pages, page 3 stored twice.
    data = [
        (1, "A", [_rev(11, "2020-01-01T00:00:00Z", 7, "u7", minor="", text="no links <minor />")]),
        (2, "B", [_rev(12, "2020-01-03T00:00:00Z", 7, "u7", text="http http http http http")]),
        (3, "C", [_rev(13, "2020-01-02T00:00:00Z", 8, "u8", minor="", text="http " * 6)]),
        (3, "C", [_rev(13, "2020-01-02T00:00:00Z", 8, "u8", minor="", text="http " * 6)]),
        (4, "D", [_rev(14, "2020-01-04T00:00:00Z", ip="192.0.2.1", text="")]),
        (5, "E", [_rev(15, "2020-01-05T00:00:00Z", ip="192.0.2.1", minor="", text="https HTTP httpd"),
                  _rev(16, "2019-02-30T00:00:00Z", 9, "u9", text="http"),
                  _rev(17, None, contributor=False)]),
    ]
    return spark.createDataFrame(data, PAGE)


def test_small_pages(spark, small_pages):
    revs = WK.flatten_revisions(small_pages)
    assert WK.minor_revision_count(small_pages).first()[0] == 4
    few = sorted(tuple(r) for r in WK.pages_with_few_links(WK.latest_revisions(small_pages)).collect())
    assert few == [(1, "A", 0), (2, "B", 5), (5, "E", 2)]
    repeat = [tuple(r) for r in WK.revisions_of_repeat_contributors(revs)
              .orderBy(*WK.contributor_history_order())
              .select("contributor_id", "revision_id").collect()]
    assert repeat == [(7, 12), (7, 11), (8, 13), (8, 13)]
    anon = {tuple(r) for r in WK.anonymous_edit_counts(small_pages).collect()}
    assert anon == {("192.0.2.1", 2)}
    bad = sorted(tuple(r) for r in WK.unparsable_revision_times(revs).collect())
    assert bad == [(5, 16, "2019-02-30T00:00:00Z"), (5, 17, None)]


def test_single_csv_export_in_order(spark, sf_dir, tmp_path):
    out = str(tmp_path / "export")
    P.repeat_contributor_revisions(spark, sf_dir, export_path=out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as handle:
        lines = list(csv.reader(handle))
    assert lines[0] == ["contributor_id", "revision_id", "username"]
    expected = sql_rows(sf_dir, P.REPEAT_CONTRIBUTOR_REVISIONS_SQL)
    got = [(int(a), int(b)) for a, b, _ in lines[1:]]
    assert got == [(a, b) for a, b, _ in expected]


def test_timeline_export_has_headers(spark, sf_dir, tmp_path):
    out = str(tmp_path / "timeline")
    result = P.repeat_contributor_timeline(spark, sf_dir, export_path=out)
    back = spark.read.option("header", True).schema(
        T.StructType([T.StructField("contributor_id", T.LongType()),
                      T.StructField("revision_id", T.LongType()),
                      T.StructField("revision_ts", T.TimestampType())])).csv(out)
    assert_same_rows(rows(back), rows(result))


def test_latest_revision_prefers_readable_time(spark, small_pages):
    latest = {r["page_id"]: r for r in WK.latest_revisions(small_pages).collect()}
    assert latest[5]["revision_id"] == 15
    assert norm(latest[3]["revision_ts"]).day == 2


def test_repeat_contributors_plan_has_no_python(spark, sf_dir):
    plan = P.repeat_contributor_revisions(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_link_hosts_small(spark):
    revs = spark.createDataFrame(
        [(1, "see http://Example.org/a and https://example.org/b"), (2, "https://x.example.net"),
         (2, "HTTP://caps.example/ ignored"), (3, None)], "page_id bigint, text string")
    from quarry.operators.wiki import link_hosts
    got = sorted(tuple(r) for r in link_hosts(revs).collect())
    assert got == [("example.org", 2, 1), ("x.example.net", 1, 1)]


def test_newest_revisions_with_heavy_duplication(spark):
    import datetime as dt
    base = dt.datetime(2020, 1, 1)
    # Made-up revisions: the newest triple is stored 50 times, the rest once.
    data = [(1, 100, base + dt.timedelta(days=30))] * 50
    data += [(i, i, base + dt.timedelta(days=i % 29)) for i in range(2, 40)]
    revs = spark.createDataFrame(data, "page_id bigint, revision_id bigint, revision_ts timestamp")
    got = [tuple(r) for r in WK.newest_revisions(revs, k=5).collect()]
    expected = sorted(set(data), key=lambda r: (r[2], r[1], r[0]), reverse=True)[:5]
    assert got == expected


def test_sessions_cross_hour_buckets(spark):
    import datetime as dt
    day = dt.datetime(2020, 1, 1)

    def at(h, m, sec=0):
        return day + dt.timedelta(hours=h, minutes=m, seconds=sec)

    # Made-up edits of contributor 1; contributor 2 edits once; one edit has no time.
    data = [(1, 1, at(0, 50)), (1, 2, at(1, 30)), (1, 3, at(3, 0)), (1, 4, at(3, 59, 59)),
            (1, 5, at(4, 59, 59)), (1, 6, at(6, 30)), (2, 7, at(1, 0)), (1, 8, None),
            (None, 9, at(2, 0))]
    revs = spark.createDataFrame(data, "contributor_id bigint, revision_id bigint, revision_ts timestamp")
    got = sorted(tuple(r) for r in WK.contributor_sessions(revs).collect())
    assert got == [(1, at(0, 50), at(1, 30), 2), (1, at(3, 0), at(4, 59, 59), 3),
                   (1, at(6, 30), at(6, 30), 1), (2, at(1, 0), at(1, 0), 1)]


def test_session_bucket_width_does_not_matter(spark, sf_dir):
    revs = P.revisions(spark, sf_dir, ("id", "timestamp", "contributor.id"))
    hourly = rows(WK.contributor_sessions(revs))
    assert_same_rows(rows(WK.contributor_sessions(revs, bucket_seconds=60)), hourly)
    assert_same_rows(rows(WK.contributor_sessions(revs, bucket_seconds=86_400)), hourly)


def test_links_are_counted_before_the_shuffle(spark, sf_dir):
    links = P.link_count_histogram(spark, sf_dir)
    plan = links._jdf.queryExecution().executedPlan().toString()
    # The plan reads from the result down to the scan.
    assert plan.rindex("Exchange") < plan.index("replace(")


def test_timeline_counts_repeats_and_returns_them_once(spark, tmp_path):
    revs = WK.flatten_revisions(spark.createDataFrame(
        [(1, "A", [_rev(1, "2020-01-01T00:00:00Z", 7, "u7")])] * 2
        + [(2, "B", [_rev(2, "2020-01-01T00:00:00Z", 8, "u8")])], PAGE))
    found = WK.repeat_contributor_timeline(revs, str(tmp_path))
    assert [(r.contributor_id, r.revision_id) for r in found.collect()] == [(7, 1)]
    # Nothing is grouped after the join by contributor.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate")
