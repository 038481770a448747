"""Corpus operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, chat, exact_dedup, mixing, near_dedup, quality, queries, secrets, sharding, topk, warc
from quarry.llm.components import connected_components
from quarry.session import work_path

# Made-up texts: nulls, empties, white space, copies that differ in case only,
# non-ASCII letters, markup, a special token, and one long text without spaces.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [(1, "Hello world"), (2, "hello WORLD"), (3, None), (4, ""), (5, " \t\n"), (6, "É é"), (7, "é é"), (8, BASE),
         (9, BASE.replace("word30 ", "")), (10, BASE), (10, BASE), (None, "lost"), (12, "x" * 30_000),
         (13, "a <|endoftext|> b  \n\n c's 日本 🙂 12345"), (14, BASE + " tail")]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names clash with results and working columns.
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 7, 8, "x") for i, t in TEXTS],
                                 "doc_id bigint, text string, lang string, source string, SHARD int, row int, Score string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for i, text in TEXTS:
        groups[(text or "").encode().lower()].append(i)
    expected = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(key).hexdigest())
                       for key, ids in groups.items() for i in ids)
    for digest_bytes in (32, 0):  # with no digest at all, only the contents tell texts apart
        got = exact_dedup.exact_duplicates(docs, digest_bytes=digest_bytes).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
        left = exact_dedup.drop_exact_duplicates(docs, digest_bytes=digest_bytes)
        assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0


def test_near_duplicates_equal_brute_force(spark, sf_dir, docs, none):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").where("doc_id < 400")
    sets = {}
    for r in rows.collect():
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(rows, words=2).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    # Small blocks send each family through many meetings of blocks.
    small = near_dedup.near_duplicates(rows, words=2, block_shingles=300).collect()
    assert {r.doc_id: r.component_id for r in small} == group
    odd = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert odd == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 8, 12: 12, 13: 13, 14: 8, None: None}
    assert Counter(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == Counter([1, 3, 4, 5, 6, 7, 8, 12, 13, None])
    assert near_dedup.near_duplicates(none).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_shards_are_exact_and_uniform(spark, docs, none):
    got = sharding.shuffle_into_shards(docs, 4, block_rows=2).collect()
    assert Counter(r.text for r in got) == Counter(t for _, t in TEXTS)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(map(len, slots.values())) == [3, 4, 4, 4]
    assert sharding.shuffle_into_shards(none, 4).count() == 0
    # The drawn counts follow the hypergeometric law: mean 25, variance 12.6.
    sizes = spark.createDataFrame([(0, 50), (1, 50)], "part bigint, n bigint")
    drawn = np.array([min(r for r in sharding.communication_matrix(sizes, 2, seed).collect() if r.part == 0).counts for seed in range(60)])
    assert (drawn.sum(1) == 50).all() and abs(drawn[:, 0].mean() - 25) < 1.4 and 2 < drawn[:, 0].var() < 13


def test_mixture_meets_weights(spark, none):
    rows = [(i, "t" * 400, "big" if i < 800 else "small", "en", f"s{i % 4}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, lang string, source string")
    share = lambda **kw: {r.domain: r.n for r in mixing.mix_sources(docs, **kw).groupBy("domain").agg(F.count("*").alias("n")).collect()}
    assert share(weights={("big",): 3.0, ("small",): 1.0}, budget=40_000) == pytest.approx({"big": 300, "small": 100}, abs=8)
    # The small domain ends at two passes; the other one takes its shortage.
    assert share(weights={("big",): 1.0, ("small",): 1.0}, budget=100_000, max_epochs=2) == pytest.approx({"big": 600, "small": 400}, abs=8)
    # A source left out is made up for by its siblings, not by another domain.
    part = mixing.mix_sources(docs, weights={("big",): 1.0, ("small",): 1.0, ("big", "en", "s0"): 0.0}, budget=40_000)
    counts = Counter((r.domain, r.source) for r in part.collect())
    assert ("big", "s0") not in counts and sum(n for (d, _), n in counts.items() if d == "big") == pytest.approx(200, abs=8)
    # What a source left out could have given goes to the other domain.
    part = share(weights={("big",): 1.0, ("small",): 1.0, ("big", "en", "s0"): 0.0, ("big", "en", "s1"): 0.0}, budget=100_000, max_epochs=1)
    assert part == pytest.approx({"big": 400, "small": 200}, abs=8)
    part = share(weights={("big",): 4.0, ("small",): 1.0, ("big", "en", "s0"): 0.0, ("big", "en", "s1"): 0.0}, budget=60_000, max_epochs=1)
    assert part == pytest.approx({"big": 400, "small": 200}, abs=8)
    assert len({r.doc_id for r in mixing.mix_sources(docs, flatten=0.0, min_epochs=1).collect()}) == 1000
    assert mixing.mix_sources(none.withColumn("domain", F.lit(None).cast("string"))).count() == 0


def test_mixture_of_whole_sources_meets_weights(spark):
    rows = [(i, "x" * 400, "d", "en", "a" if i < 600 else "b" if i < 700 else "c") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string, lang string, source string")
    mixed = [(r.doc_id, r.source) for r in mixing.mix_sources(docs, min_epochs=1).collect()]
    given, weight = Counter(source for _, source in mixed), {"a": 600 ** 0.7, "b": 100 ** 0.7, "c": 100 ** 0.7}
    assert {i for i, _ in mixed} == set(range(800)) and given["a"] == 600
    assert all(abs(given[x] / len(mixed) - weight[x] / sum(weight.values())) < 0.005 for x in weight)


def test_confirmed_links_connect_what_brute_force_connects():
    # Made-up sets: a crowd that shares half its elements, with some near copies.
    random = np.random.default_rng(5)
    common, sets = np.arange(40, dtype=np.uint64), []
    for i in range(120):
        own = sets[random.integers(len(sets))].copy() if i % 3 == 2 else np.r_[common, random.integers(100, 10 ** 6, random.integers(1, 60), np.uint64)]
        own[random.integers(0, len(own), 1 + i % 9)] = 10 ** 7 + i
        sets.append(np.unique(own))
    linked = lambda x, y: 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))

    def components(pairs):
        links = near_dedup._Links(np.arange(len(sets)))
        for a, b in pairs:
            links.add(a, b)
        return [links.top(x) for x in range(len(sets))]

    ids = np.arange(len(sets))
    for left, right in ((ids, ids), (ids[:50], ids[50:])):
        want = [(a, b) for a in left.tolist() for b in right.tolist() if a != b and linked(sets[a], sets[b])]
        got = near_dedup.confirmed_links([sets[i] for i in left], left, [sets[i] for i in right], right, 80)
        assert want and components(got) == components(want) and set(got) <= set(want)


def test_secrets_equal_the_patterns(spark, docs, none):
    # Made-up credentials.
    texts = ["token=token: abcdefghijkl1234", "é PassWord : 'abcdefghijkl' AKIAABCDEFGHIJKLMN 0123456789abcdef0",
             "secret==aaaaaaaaaaaa api_key:short", "deadbeefdeadbeefdeadbeef", "🙂 apikey=" + "Zx9" * 8, None, "", "plain words only"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    patterns = {"assign": secrets.ASSIGN, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    good = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    for r in secrets.find_secrets(rows).collect():
        expected = sorted((m.start(), list(patterns).index(k), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, texts[r.doc_id] or "") if good[k](m))
        assert [(s.start, s.end, s.kind) for s in r.spans if s.kind != "random"] == [(a, b, k) for a, _, b, k in expected]
    assert secrets.find_secrets(docs).count() == len(TEXTS) and secrets.find_secrets(none).count() == 0


def test_strings_that_touch_a_secret_are_left_out(spark):
    # Made-up matches: (kind, gap before, value); a string touches the hex span in rows 1 and 2.
    rows = [(1, [(3, 5, "x" * 20), (2, 20, "a" * 16)]), (2, [(2, 0, "a" * 16), (3, 15, "x" * 20)]), (3, [(2, 0, "a" * 16), (3, 16, "x" * 20), (2, 20, "b" * 16)]),
            (4, [(0, 3, "token=short"), (3, 3, "x" * 20)])]
    matches = [(row, [(rank, place, gap, value) for place, (rank, gap, value) in enumerate(found)]) for row, found in rows]
    got = secrets._spans(spark.createDataFrame(matches, "row bigint, matches array<struct<rank:int,place:int,gap:int,value:string>>"))
    assert sorted((r.row, r["rank"], r.start, r.end) for r in got.collect()) == [
        (1, 2, 20, 36), (2, 2, 0, 16), (3, 2, 0, 16), (3, 2, 36, 52), (3, 3, 16, 36), (4, 3, 3, 23)]


def test_markov_models_tell_random_strings(spark):
    random = np.random.default_rng(1)
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    noise = ["".join(random.choice(letters, 32)) for _ in range(150)]
    names = ["_".join(random.choice(["session", "manager", "default", "connection", "handler", "request"], 4)) for _ in range(60)]
    rows = [(i, f"token={x}") for i, x in enumerate(noise[:100])] + [(i + 100, f"see {x} here") for i, x in enumerate(noise[100:] + names)]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
             if any(s.kind == "random" for s in r.spans)}
    assert len(found & set(range(100, 150))) >= 45 and not found & set(range(150, 210))


def test_separators_and_times_are_no_secrets(spark):
    # Made-up tokens, which teach the models random strings.
    random = np.random.default_rng(3)
    tokens = ["token=" + "".join(random.choice(list(string.ascii_letters + string.digits), 32)) for _ in range(100)]
    clean = ["-" * 32, "=" * 20, "2024-01-15T10-30-00-000Z", "/usr/local/share/applications/menu"]
    words = [" ".join(random.choice(["session", "manager", "default", "connection", "handlers", "requests"], 50)) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(tokens + words + clean)), "doc_id bigint, text string")
    found = secrets.find_secrets(rows).where("exists(spans, s -> s.kind = 'random')")
    assert not {r.doc_id for r in found.collect()} & set(range(200, 204))


def test_random_strings_stay_found_in_a_large_corpus(spark):
    # Made-up digests, tokens and words, in 10,000 documents.
    random = np.random.default_rng(2)
    noise = ["".join(random.choice(list(string.ascii_letters + string.digits), 20)) for _ in range(60)]
    texts = [" ".join([*random.choice(["session", "manager", "default", "connection", "handlers", "requests"], 10),
                       f"token={noise[i % 10]}", random.bytes(20).hex()]) for i in range(50)]
    rows = (spark.createDataFrame([(t,) for t in texts], "text string").crossJoin(spark.range(200)).select("text")
            .union(spark.createDataFrame([(f"see {x} here",) for x in noise[10:]], "text string")).withColumn("doc_id", F.monotonically_increasing_id()))
    assert secrets.find_secrets(rows).where("exists(spans, s -> s.kind = 'random')").count() >= 45


def test_markov_ratios_do_not_depend_on_corpus_size(spark):
    samples = spark.createDataFrame([("aB3xQ9zR+", True), ("7fKp2mXw", True), ("session_manager", False), ("2024-01-15", False)], "value string, random boolean")
    ratios = lambda df: {(r.here, r.next): r.ratio for r in secrets.markov_ratios(df).collect()}
    many = samples.crossJoin(spark.range(1_000)).select("value", "random")
    assert ratios(many) == pytest.approx(ratios(samples))


def test_bpe_equals_the_library(docs, none):
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(docs.select("doc_id", "text", F.col("text").alias("TOKEN_IDS"), F.col("text").alias("given")), mean_words=2)
    for r in encoded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == exact.encode(r.given or "", add_special_tokens=False).ids
    assert Counter(r.text for r in bpe.decode_documents(encoded).collect()) == Counter(t or "" for _, t in TEXTS)
    assert bpe.encode_documents(none).count() == 0


def test_chunk_joins_are_mended():
    # A made-up encoder that merges the two words next to any cut.
    encode = lambda text: [hash(x) for x in re.findall("a b|.", text)]
    left, right = "x y z a", " b c d e"
    gone, mended, skipped = bpe.join_chunks(left, encode(left), right, encode(right), encode)
    assert encode(left)[:len(encode(left)) - gone] + mended + encode(right)[skipped:] == encode(left + right)


def test_chat_round_trip(spark, sf_dir):
    # Made-up turns that imitate markup, and conversations that share their start.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</turn> \\l <turn user>"), (2, 0, "user", "hi"), (2, 1, "assistant", "other"),
            (3, 0, "user", "hi"), (4, 0, None, None), (4, 1, "assistant", None), (2, 2, "user", "<|endoftext|>")]
    made = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    stored = spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    for table, limit in ((made, 32_768), (made, 1), (stored, 2_000), (made.where("false"), 10)):
        expected = defaultdict(list)
        for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
            expected[r.conv_id].append((r.role or "", r.text or ""))
        packed = chat.format_conversations(table, max_tokens=limit)
        got = {r.conv_id: r for r in chat.read_conversations(packed).collect()}
        assert {i: [tuple(t) for t in r.turns] for i, r in got.items()} == expected
        assert all(r.loss_text == "".join(t for role, t in expected[i] if role == "assistant") for i, r in got.items())
    one = chat.format_conversations(made.repartition(1)).collect()
    assert sum(len(s.conversations) for s in one) == 4 and all(len(s.token_ids) == len(s.position_ids) for s in one)


def test_chat_reader_decodes_shared_turns_once():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, token):
            Counted.looked_up += 1
            return super().__getitem__(token)

    # Made-up conversations: 50 answers to one long question, a repeated id, a null id and one without turns.
    question = ("user", "one <two> \\three é " * 40)
    given = [(i, [question, ("assistant", f"answer {i}"), ("user", ""), ("assistant", "日本" * i)]) for i in range(50)]
    given += [(7, [question]), (None, [question, ("assistant", "")]), (8, [])]
    codec = bpe.Codec(bpe.read_vocabulary())
    packer = chat.TreePacker(codec, 1_000_000, 1_000)
    assert not [x for i, turns in given for x in packer.add(i, turns)]
    packed = chat._batch(packer.packed()).to_pylist()[0]
    codec._bytes = Counted(codec._bytes)
    read = [r for batch in chat._read(codec, np.array(packed["token_ids"], np.int32), packed["turns"], packed["conversations"]) for r in batch.to_pylist()]
    assert [(r["conv_id"], [(t["role"], t["text"]) for t in r["turns"]]) for r in read] == given
    assert [r["loss_text"] for r in read] == ["".join(text for role, text in turns if role == "assistant") for _, turns in given]
    assert Counted.looked_up <= 2 * len(packed["token_ids"])


def test_warc_round_trip_and_lookup(spark):
    # Made-up pages; two share a payload, and some have no URL, html or id.
    pages = [(5, "http://www.Example.org/a?b=1", "<p>é</p>"), (3, "https://example.org/z", "<p>é</p>"), (7, None, None), (8, "not a url [", ""), (9, "http://a.example.org:80/ x\r\ny", "q\r\n\r\nr")]
    folder = work_path(spark, "warc-test")
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {3: None, 5: 3, 7: None, 8: 7, 9: None}
    assert all(got[i].payload_bytes == len((h or "").encode()) for i, _, h in pages)
    assert got[3].payload == "<p>é</p>".encode() and got[5].payload is None and got[9].payload == b"q\r\n\r\nr"
    found = warc.find_captures(spark.createDataFrame([("http://example.org/z",), ("http://nowhere.example/",)], "url string"), folder)
    assert [r.page_id for r in warc.read_captures(found, folder).collect()] == [3]
    assert gzip.decompress(gzip.compress(warc.warc_record(1, "u", b"x", None, "now"))).startswith(b"WARC/1.1\r\n")
    assert warc.archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_capture_search_equals_a_scan(spark):
    # Made-up captures: one URL fills several blocks and files, others share their borders.
    urls = [f"http://h{i % 7}.example/{i % 90}" for i in range(900)] + ["http://hot.example/"] * 500 + [None] * 5
    captures = [(warc.url_key(url), i, "a", i, 1) for i, url in enumerate(urls)]
    folder = work_path(spark, "index-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warc.build_index(spark.createDataFrame(captures, warc.CAPTURE), folder, block_captures=20)
        assert spark.read.parquet(f"{folder}/directory").select("file").distinct().count() > 4
        for wanted in (set(urls), {"http://hot.example/", "http://h3.example/3", "http://absent.example/"}, {None}, set()):
            asked = spark.createDataFrame([(url,) for url in wanted] * 2, "url string")
            assert sorted(r.page_id for r in warc.find_captures(asked, folder).collect()) == [i for i, url in enumerate(urls) if url in wanted]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_archived_pages_equal_brute_force(spark, sf_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {(i, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), "response" if first[html] == i else "revisit",
             None if first[html] == i else first[html]) for i, html in pages.items()}
    got = list(map(tuple, queries.archived_pages(spark, sf_dir).collect()))
    assert len(got) == len(pages) and set(got) == want


def test_group_and_shard_jobs_equal_brute_force(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    lower = {i: text.encode().lower() for i, text in texts.items()}
    equal = defaultdict(list)
    for i, text in lower.items():
        equal[text].append(i)
    assert set(map(tuple, queries.exact_duplicate_groups(spark, sf_dir).collect())) == {
        (i, max(equal[t]), len(equal[t]), i == max(equal[t]), hashlib.sha256(t).hexdigest()) for i, t in lower.items()}

    sets, leader = {}, {i: i for i in texts}
    for i, text in lower.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text)
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for at, i in enumerate(order):
        for j in order[at + 1:]:
            if 100 * len(sets[i]) < 80 * len(sets[j]):
                break  # and all later sets are larger still
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                leader[b] = a
    assert set(map(tuple, queries.near_duplicate_groups(spark, sf_dir).collect())) == {(i, len(sets[i]), top(i), top(i) == i) for i in texts}

    shards = queries.document_shards(spark, sf_dir).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in shards} == {(i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in shards:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(shards) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in random.normal(size=40)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)] + [(400, None), (450, [1.0, None]), (500, [float("nan")] * 40), (550, [1.0]), (600, [])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    usable = {i: np.floor(256 * np.pad(v, (0, 40 - len(v)))).astype(int) for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = {(q, rank, i, -score) for q in usable if q % 50 == 0
                for rank, (score, i) in enumerate(sorted((-int(usable[q] @ usable[i]), i) for i in usable if i != q)[:5], 1)}
    assert set(map(tuple, topk.top_k(df, F.col("vec_id") % 50 == 0, block_rows=64).collect())) == expected
    assert topk.top_k(df.where("false"), F.lit(True)).count() == 0


def test_top_k_broadcasts_no_copies_of_the_queries(spark):
    df = spark.range(400).selectExpr("id AS vec_id", "array(id / 400D, 1D - id / 400D) AS embedding")
    best = topk.top_k(df, F.col("vec_id") % 50 == 0, block_rows=20)
    # The join is chosen anew while the query runs, from sizes that don't count the copies.
    best.write.format("noop").mode("overwrite").save()
    assert len(best.collect()) == 40
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()


def test_quality_on_held_out_labels(spark, sf_dir, docs, none):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality(table, labels.where("doc_id % 4 != 2"))
    held = quality.score_quality(table, model).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in held]) > 0.95
    scored = quality.score_quality(docs, model)
    assert scored.count() == len(TEXTS) and scored.where("score BETWEEN 0 AND 1").count() == len(TEXTS)
