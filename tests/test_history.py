"""Page histories, retention and search: reference SQL, made-up pages and laws."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, rows, sql_rows
from quarry.operators import search, wiki as WK
from quarry.plans import search as PS, wiki as P
from quarry.sources.xml import PAGE


@pytest.mark.parametrize("job, sql", [(P.editor_retention, P.EDITOR_RETENTION_SQL), (P.page_reverts, P.PAGE_REVERTS_SQL)], ids=["retention", "reverts"])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = rows(job(spark, data_dir))
    assert_same_rows(got, sql_rows(data_dir, sql))
    assert got


def test_retention_laws(spark, sf_dir):
    for _, since, active, size in rows(P.editor_retention(spark, sf_dir)):
        assert 0 < active <= size and since >= 0 and (since or active == size)


def _page(page_id, texts):
    """A made-up page with one revision a minute, given newest first."""
    revisions = [(100 + i, f"2020-01-01T{i // 60:02d}:{i % 60:02d}:00Z", (i, None, None), None, text) for i, text in enumerate(texts)]
    return page_id, f"P{page_id}", revisions[::-1]


def test_reverts_of_made_up_pages(spark):
    pages = [_page(1, ["a", "b", "a", "a", "c", "", "c", None, "c", "a"]), _page(2, ["x", "X", "x "]), _page(3, ["k", "v"] * 400), _page(2, ["x", "X", "x "])]
    got = {}
    for r in WK.page_reverts(WK.page_histories(spark.createDataFrame(pages, PAGE))).collect():
        got.setdefault(r.page_id, []).append((r.revision_id - 100, r.restored_revision_id - 100, r.undone_revisions))
    assert sorted(got[1]) == [(2, 0, 1), (6, 4, 1), (8, 6, 1), (9, 3, 5)]
    assert 2 not in got and sorted(got[3]) == [(i, i - 2, 1) for i in range(2, 800)]


def _same_ranking(got, want):
    assert sorted(r[:4] for r in got) == sorted(r[:4] for r in want)
    scores = {r[:4]: r[4] for r in want}
    assert all(math.isclose(r[4], scores[r[:4]], abs_tol=1e-5) for r in got)


def test_search_matches_reference_sql(spark, data_dir):
    _same_ranking(rows(PS.page_search(spark, data_dir)), sql_rows(data_dir, PS.PAGE_SEARCH_SQL))


def test_search_reads_only_its_words(spark, tmp_path):
    # Made-up texts; the Kelvin sign is no ASCII letter, however it is lower-cased.
    texts = [(1, "a", "Red red fox"), (2, "b", "fox Kelvin elvin"), (3, "c", "!?"), (4, "d", "_x9 kelvin " + "fox " * 50)]
    folder = str(tmp_path / "index")
    search.write_search_index(spark.createDataFrame(texts, "page_id bigint, title string, text string"), folder)
    got = [(r["query"], r["rank"], r.page_id) for r in search.search_pages(spark, folder, ["RED, red", "kelvin", "", "fox", "fox"], k=2).orderBy("query", "rank").collect()]
    assert got == [("RED, red", 1, 1), ("fox", 1, 4), ("fox", 2, 2), ("kelvin", 1, 4)] or got == [("RED, red", 1, 1), ("fox", 1, 4), ("fox", 2, 1), ("kelvin", 1, 4)]
    plan = search.read_postings(spark, folder, ["red"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,red)]" in plan or "In(word, [red])" in plan
    assert spark.read.parquet(f"{folder}/totals").first().pages == 4
