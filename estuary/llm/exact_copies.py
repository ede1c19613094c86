"""Exact de-duplication: equal texts, white space aside, by content hash with a comparison of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import documents, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _bare(text: F.Column) -> F.Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _hashed(bare: F.Column) -> F.Column:
    return F.unhex(F.md5(bare))


def _repeated_hashes(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def label_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, the size of its group, and whether it is this row.

    Texts are equal if they agree after deleting ASCII white space; a null text
    is an empty one. The longest original text stays, then the smallest doc_id.
    Of rows that repeat a doc_id with the same text, one is kept.

    Only hashes and lengths of all documents are shuffled. Whole texts move
    just for hashes that occur twice or more, once, and pre-aggregated, so a
    text held by a third of all rows reaches a reducer once per task.
    """
    bare = _bare(F.col("text"))
    keyed = stored(
        docs.select(
            "doc_id",
            _hashed(bare).alias("hash"),
            F.sha2(bare, 256).alias("text_sha256"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
        ),
        "hashed-texts",
    )
    groups = keyed.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("text_sha256").alias("text_sha256")
    )
    single = groups.where("n = 1").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeated = stored(groups.where("n > 1").select("hash"), "repeated-hashes")
    texts = docs.select("doc_id", bare.alias("bare"), F.coalesce(F.char_length("text"), F.lit(0)).alias("points"))
    texts = texts.withColumn("hash", _hashed(F.col("bare"))).join(repeated, "hash", "left_semi")
    # Grouping by the text itself compares bytes, so colliding hashes fall apart here.
    equal = texts.groupBy("hash", "bare").agg(
        F.count("*").alias("group_size"), F.min(F.struct(-F.col("points"), F.col("doc_id"))).alias("best")
    )
    equal = equal.select(
        "hash",
        F.sha2("bare", 256).alias("text_sha256"),
        "group_size",
        F.col("best.doc_id").alias("keep_id"),
        (-F.col("best.col1")).alias("keep_points"),
    )
    copies = keyed.join(equal, ["hash", "text_sha256"])
    order = Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("points"))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("points") == F.col("keep_points"))
    copies = copies.withColumn("kept", first & (F.row_number().over(order) == 1))
    return single.unionByName(copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one row left of each group of equal texts (see `label_copies`)."""
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), _bare(F.col("text")).alias("bare"))
    rows = rows.withColumn("hash", _hashed(F.col("bare")))
    repeated = stored(_repeated_hashes(docs.select(_hashed(_bare(F.col("text"))).alias("hash"))), "repeated-hashes")
    rank = F.struct(-F.coalesce(F.char_length("row.text"), F.lit(0)), F.col("row.doc_id"))
    best = rows.join(repeated, "hash", "left_semi").groupBy("hash", "bare").agg(F.min_by("row", rank).alias("row"))
    return rows.join(repeated, "hash", "left_anti").select("row.*").unionByName(best.select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which copy stays."""
    return label_copies(documents(spark, data_dir))
