"""Jobs of the corpus operators over the stored tables.

Each job applies one operator to its whole table and returns a compact record
of the result: ids, decisions, sizes and digests, which two runs can be compared by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, fill_in_middle, lexical_search, mixing, near_dedup, quality, secrets, sharding, substring_dedup, topk, warc
from quarry.sources.tables import read_table

#: A document counts as good from this probability.
GOOD = 0.7


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def source_domain() -> Column:
    """A stable domain for sources that no catalogue assigns to one."""
    return F.concat(F.lit("domain"), F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 4)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the training mixture, once per epoch, with their domain."""
    docs = read_table(spark, data_dir, "documents").withColumn("domain", source_domain())
    return mixing.mix_sources(docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group by two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the known formats, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
                        _sha256(listed(F.filter("spans", lambda s: s["kind"] != "random"))).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in a uniform shuffle over 40 shards."""
    dealt = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), 40)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = bpe.decode_documents(encoded.withColumn("ids_sha256", F.sha2("token_ids", 256)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", _sha256(F.col("text")).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive record of each page, read back through the capture index."""
    records = warc.archive_pages(read_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most alike to each fiftieth one, by inner product."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def fill_in_middle_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged, with digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       _sha256(F.col("output")).alias("output_sha256"), _sha256(restored).alias("restored_sha256"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 or more words that occur earlier."""
    left = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))
