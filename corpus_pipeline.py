"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept. All but the last return the columns of documents, others than the named
ones included. Null and empty texts go with the first stage; of repeated rows
one is left; ties go to the smaller doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm import byte_pairs, exact_copies, language_id, near_copies, source_mix
from estuary.llm.common import documents, stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters and texts in no known language."""
    return language_id.keep_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents by source weight; one taken twice stands there twice."""
    return source_mix.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each text, and a digest of the bytes they decode to; a null text has none."""
    ranks = byte_pairs.default_ranks()
    encoded = stored(byte_pairs.encode(docs, ranks).select("doc_id", "ids"), "token-ids")
    back = byte_pairs.decode(encoded, ranks)
    return back.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("known_languages", known_languages),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, writing the result of each and reading it again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
