"""The fill-in-middle transformation against a plain Python one, and its way back."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.fill_in_middle import fill_in_middle, original_text
from quarry.llm.queries import fill_in_middle_forms

# Made-up texts: nulls, markers, control characters, wide characters, one very long text.
TEXTS = [None, "", "a", "a b", "é日本🙂 x\x00\n", "<P> marks", "<<S", "half <P", "P> rest <", "\r\n\t", "word " * 40_000]
ROWS = [(i, TEXTS[i % len(TEXTS)] if i % 3 else f"text {i}: Some words, 12 <, é.") for i in range(300)] + [(5, "twice"), (5, "twice"), (None, "no id")]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), out


def test_equals_plain_python_and_round_trips(spark):
    docs = spark.createDataFrame([(i, t, t, 1) for i, t in ROWS], "doc_id bigint, text string, given string, FORM int")
    got = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got) == Counter(expected(*r) for r in ROWS)
    assert all(r.back == (r.given or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_query_over_the_stored_documents(spark, sf_dir):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect():
        *fields, output = expected(*r)
        want.add((*fields, digest(output), digest(r.text or "")))
    result = fill_in_middle_forms(spark, sf_dir)
    assert result.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {tuple(r) for r in result.collect()} == want
