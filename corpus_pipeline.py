"""A corpus made ready for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of the stored tables, and returns documents; the last returns tokens.
``run`` applies all of them, storing the result of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, mixing, near_dedup, quality
from quarry.llm.common import column, stored
from quarry.llm.queries import GOOD, source_domain
from quarry.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on all labels finds good."""
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model, score_col="_quality")
    return scored.where(scored["_quality"] >= GOOD).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; other sources come again until the weights hold."""
    # As one column, the documents' own columns can't clash with those of the mixture.
    rows = docs.select(F.struct(*[column(name) for name in docs.columns]).alias("document"), "doc_id", "lang", "source",
                       source_domain().alias("domain"), mixing.estimated_tokens().alias("tokens"))
    return mixing.mix_sources(rows, min_epochs=1, tokens=F.col("tokens")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
