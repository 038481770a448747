"""Raw wiki dump jobs against a plain Python XML parse of the same elements."""

from __future__ import annotations

import datetime
import re
import xml.etree.ElementTree as ET

import pytest

from conftest import assert_same_rows, duck, rows
from quarry.plans import dump as P
from quarry.sources.xml import parse_page_elements, read_dump_elements

TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def _ts(value):
    if value is None or not TS.fullmatch(value):
        return None
    try:
        return datetime.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _child(elem, tag):
    found = elem.find(tag) if elem is not None else None
    return None if found is None else found.text


def brute_force(folder):
    """Flat revisions and malformed page_seq values, parsed element by element."""
    elements = duck(folder).execute("SELECT page_seq, xml FROM wiki_xml").fetchall()
    flat, bad = [], []
    for seq, xml in elements:
        try:
            page = ET.fromstring(xml)
        except ET.ParseError:
            bad.append(seq)
            continue
        for rev in page.findall("revision"):
            contributor = rev.find("contributor")
            cid = _child(contributor, "id")
            text = rev.find("text")
            flat.append((seq, int(page.find("id").text), page.find("title").text,
                         int(rev.find("id").text), _ts(_child(rev, "timestamp")),
                         None if cid is None else int(cid), _child(contributor, "username"),
                         _child(contributor, "ip"), rev.find("minor") is not None,
                         text.text if text is not None and text.text else None))
    return elements, flat, bad


@pytest.fixture(scope="module")
def expected(data_dir):
    return brute_force(data_dir)


def test_parse_wiki_dump(spark, data_dir, expected):
    _, flat, bad = expected
    assert_same_rows(rows(P.parse_wiki_dump(spark, data_dir)), flat)
    parsed = P.parsed_pages(spark, data_dir)
    assert sorted(r[0] for r in parsed.where("NOT well_formed").select("page_seq").collect()) == sorted(bad)


def test_raw_line_counts(spark, data_dir, expected):
    elements, _, _ = expected
    lines = [line for _, xml in elements for line in xml.split("\n")]
    want = {m: sum(m in line for line in lines) for m in P.MINOR_SPELLINGS}
    assert dict(rows(P.minor_marker_spellings(spark, data_dir))) == want
    assert rows(P.count_minor_lines(spark, data_dir)) == [(want["<minor />"],)]


def test_parsed_minor_counts(spark, data_dir, expected):
    elements, flat, _ = expected
    minor = sum(1 for r in flat if r[8])
    assert rows(P.count_minor_revisions_from_dump(spark, data_dir)) == [(minor,)]
    raw = sum("<minor />" in line for _, xml in elements for line in xml.split("\n"))
    assert rows(P.minor_count_reconciliation(spark, data_dir)) == [(raw, minor)]


def _latest(flat):
    best = {}
    for r in flat:
        key = (r[4] is not None, r[4] or datetime.datetime.min, r[3])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r)
    return [r for _, r in best.values()]


def test_few_link_pages_from_dump(spark, data_dir, expected):
    _, flat, _ = expected
    want = []
    for r in _latest(flat):
        if r[9] is not None and r[9].count("http") <= 5:
            want.append((r[1], r[2], r[9].count("http")))
    assert_same_rows(rows(P.few_link_pages_from_dump(spark, data_dir)), want)


def test_repeat_contributor_revisions_from_dump(spark, data_dir, expected):
    _, flat, _ = expected
    counts = {}
    for r in flat:
        if r[5] is not None:
            counts[r[5]] = counts.get(r[5], 0) + 1
    keep = [r for r in flat if r[5] is not None and counts[r[5]] >= 2]
    keep.sort(key=lambda r: (r[5], r[4] is None, -(r[4].timestamp() if r[4] else 0), -r[3]))
    got = rows(P.repeat_contributor_revisions_from_dump(spark, data_dir))
    assert [g[:2] for g in got] == [(r[5], r[3]) for r in keep]


def test_dump_file_splits_across_tasks(spark, sf_dir, tmp_path):
    """One large dump file is read by several tasks and parses like the table."""
    elements = duck(sf_dir).execute("SELECT xml FROM wiki_xml ORDER BY page_seq").fetchall()
    path = tmp_path / "dump.xml"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("<mediawiki>\n")
        for (xml,) in elements:
            handle.write(xml + "\n")
        handle.write("</mediawiki>\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(max(4096, path.stat().st_size // 8)))
    try:
        raw = read_dump_elements(spark, str(path))
        assert raw.rdd.getNumPartitions() > 1
        from_file = parse_page_elements(raw).where("well_formed").select("page").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    from_table = P.well_formed_pages(spark, sf_dir).select("page").collect()
    assert sorted(map(str, from_file)) == sorted(map(str, from_table))


def test_parse_wiki_dump_outputs(spark, sf_dir, tmp_path):
    _, flat, bad = brute_force(sf_dir)
    table, quarantine = str(tmp_path / "revisions"), str(tmp_path / "quarantine")
    P.parse_wiki_dump(spark, sf_dir, table_path=table, quarantine_path=quarantine)
    assert_same_rows(rows(spark.read.parquet(table)), flat)
    held = spark.read.parquet(quarantine).collect()
    assert sorted(r["page_seq"] for r in held) == sorted(bad)
    assert all(r["xml"].lstrip().startswith("<page") for r in held)


def test_dump_reader_keeps_page_after_a_torn_one(spark, tmp_path):
    # Made-up dump: the second page is cut off before its end tag.
    text = ("<mediawiki><siteinfo><sitename>x</sitename></siteinfo>\n"
            "<page><title>A</title><id>1</id><revision><id>11</id></revision></page>\n"
            "<page><title>B</title><id>2</id><revision><id>12</id>\n"
            "<page><title>C</title><id>3</id><revision><id>13</id></revision></page>\n"
            "</mediawiki>\n")
    path = tmp_path / "torn.xml"
    path.write_text(text, encoding="utf-8")
    parsed = parse_page_elements(read_dump_elements(spark, str(path))).collect()
    good = sorted(r["page"]["id"] for r in parsed if r["well_formed"])
    assert good == [1, 3]
    assert sum(1 for r in parsed if not r["well_formed"]) == 1


def test_parsing_one_dump_file_equals_the_table_form(spark, sf_dir, tmp_path):
    pages = P.well_formed_pages(spark, sf_dir).select("xml").collect()
    path = tmp_path / "dump.xml"
    path.write_text("<mediawiki>\n" + "\n".join(r.xml for r in pages) + "\n</mediawiki>\n", encoding="utf-8")
    got = P.parse_dump_files(spark, str(path)).drop("page_seq")
    assert_same_rows(rows(got), rows(P.parse_wiki_dump(spark, sf_dir).drop("page_seq")))


def test_text_in_place_of_a_number_leaves_the_page_well_formed(spark):
    xml = "<page><id>1</id><title>A</title><revision><id>2</id><contributor><id>abc</id></contributor></revision></page>"
    row = parse_page_elements(spark.createDataFrame([(xml,)], "xml string")).first()
    assert row.well_formed and row.page.id == 1
    assert row.page.revision[0].id == 2 and row.page.revision[0].contributor.id is None


def test_reconciliation_matches_sets_of_contents(spark, data_dir):
    from quarry.operators import wiki as WK
    from quarry.sources.xml import PAGE
    stored = spark.read.schema(PAGE).parquet(f"{data_dir}/wiki_stored_pages.parquet")
    sides = []
    for df in (P.parse_wiki_dump(spark, data_dir), WK.flatten_revisions(stored)):
        held = {}
        for r in df.collect():
            if r.page_id is not None and r.revision_id is not None:
                held.setdefault((r.page_id, r.revision_id), set()).add(
                    (r.revision_ts, r.contributor_id, r.username or "", r.ip or "", r.is_minor, r.text or ""))
        sides.append(held)
    left, right = sides
    want = {}
    for key in left.keys() | right.keys():
        place = 1 if key not in right else 2 if key not in left else 0 if left[key] == right[key] else 3
        want.setdefault(key[0], [0, 0, 0, 0])[place] += 1
    got = {r[0]: list(r[1:]) for r in P.dump_table_reconciliation(spark, data_dir).collect()}
    assert got == want
    assert all(sum(v[i] for v in got.values()) for i in (0, 1, 2, 3)) or data_dir.endswith("odd")


def test_only_white_space_and_comments_may_follow_the_element(spark):
    # Made-up values that hold more than one element, or less.
    page = "<page><id>1</id><title> a &lt;b </title></page>"
    good = [page, f" {page}\n<!-- end -->\n", f"<?xml version='1.0'?>{page}"]
    bad = [f"{page} junk", page * 2, f"junk{page}", f"{page}<other/>", page[:-7], f"{page}</page>", "", None]
    parsed = parse_page_elements(spark.createDataFrame([(x,) for x in good + bad], "xml string")).collect()
    assert [r.well_formed for r in parsed] == [True] * len(good) + [False] * len(bad)
    assert all((r.page is not None) == r.well_formed for r in parsed) and parsed[0].page.title == " a <b "


def _flat(pages):
    """Flat revisions of {id: (title, revisions as brute_force lists them)}."""
    return [(i, title, *r) for i, (title, revisions) in pages.items() for r in revisions]


def test_refresh_from_one_dump_file(spark, data_dir, expected, tmp_path):
    from quarry.sources.tables import read_published
    from quarry.sources.xml import PAGE

    pages = {}
    for i, title, revisions in duck(data_dir).execute("SELECT id, title, revision FROM wiki_stored_pages").fetchall():
        pages[i] = title, [(r["id"], _ts(r["timestamp"]), (r["contributor"] or {}).get("id"), (r["contributor"] or {}).get("username") or None,
                            (r["contributor"] or {}).get("ip") or None, r["minor"] is not None, r["text"] or None) for r in revisions]
    elements, flat, bad = expected
    by_seq = {}
    for seq, page_id, title, *revision in flat:
        by_seq.setdefault(seq, (page_id, title, []))[2].append(tuple(revision))
    for _, (page_id, title, revisions) in sorted(by_seq.items()):
        pages[page_id] = title, revisions
    path = tmp_path / "dump.xml"
    path.write_text("<mediawiki>\n" + "\n".join(x for seq, x in sorted(elements) if seq not in bad) + "\n</mediawiki>\n", encoding="utf-8")
    table = str(tmp_path / "pages")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(path.stat().st_size // 8))
    try:
        stored = spark.read.schema(PAGE).parquet(f"{data_dir}/wiki_stored_pages.parquet")
        assert_same_rows(rows(P.refresh_pages_from_dump_file(stored, str(path), table)), _flat(pages))
        again = P.refresh_pages_from_dump_file(read_published(spark, table), str(path), table)
        assert_same_rows(rows(again), _flat(pages))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(p.name for p in (tmp_path / "pages").iterdir() if not p.name.startswith(".")) == ["version-000000001", "version-000000002"]
