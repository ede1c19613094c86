"""Mixing sources to target weights with thresholds on a hash of the document id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import documents, small, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Share of all words that the mix takes, and how often it may take one document.
SHARE, MOST_COPIES = 1.5, 2
#: Bits of the hash that the first and the second histogram resolve.
COARSE, FINE = 10, 14
#: Sources up to which their thresholds are broadcast; beyond it the join is shuffled.
BROADCAST_SOURCES = 200_000


def _hash(bits: int) -> F.Column:
    """The leading bits of the document's hash."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its words and its target.

    The budget is dealt by weight; a source stops at MOST_COPIES times its
    words and the others share what is over. In order of words per weight,
    the level (budget left per weight left, all sources before being full)
    rises up to the first source that it cannot fill and falls from there, so
    its highest value is the final one and no repeated resharing is needed.
    These sums run over one row per source, not over documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = sources.withColumn("weight", F.get(weights, (rank % len(WEIGHTS)).cast("int")))
    limit = MOST_COPIES * F.col("source_size")
    fullest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit.cast("double")).over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / shares)
    level = F.max("level").over(everything)
    target = F.least(limit.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def mix_thresholds(sizes: DataFrame) -> DataFrame:
    """Per source: whole copies taken of each document, and the hash below which one more is taken.

    A histogram of words over COARSE leading bits finds the bucket in which
    the rest of the target runs out; a second one, over that bucket alone,
    finds the cut nearest to the target. Thresholds are nested: a larger
    target keeps all that a smaller one takes.
    """
    targets = stored(source_targets(sizes), "source-targets")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("copies", copies).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    coarse = sizes.groupBy("source", _hash(COARSE).alias("bucket")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket")
    coarse = coarse.withColumn("above", F.sum("words").over(upto)).withColumn("below", F.col("above") - F.col("words"))
    bound = coarse.join(targets, same(coarse, targets)).where("below <= rest AND rest < above")
    bound = stored(bound.select(targets["source"], "bucket", "below", "rest"), "boundary-buckets")

    bound = small(bound, BROADCAST_SOURCES)
    cells = sizes.withColumn("cell", _hash(COARSE + FINE))
    cells = cells.join(bound, same(cells, bound) & (F.shiftright("cell", FINE) == bound["bucket"]))
    cells = cells.groupBy(bound["source"], "bucket", "below", "rest", "cell").agg(F.sum("size").alias("words"))
    cells = cells.withColumn("taken", F.col("below") + F.sum("words").over(Window.partitionBy("source").orderBy("cell")))
    cuts = cells.select("source", (F.col("cell") + 1).alias("cut"), F.abs(F.col("taken") - F.col("rest")).alias("off"))
    start = bound.select("source", F.shiftleft("bucket", FINE).alias("cut"), F.abs(F.col("below") - F.col("rest")).alias("off"))
    cuts = cuts.unionByName(start).groupBy("source").agg(F.min_by("cut", F.struct("off", "cut")).alias("cut"))
    return targets.join(cuts, same(targets, cuts), "left").select(
        targets["source"], "source_size", "target", "copies", F.coalesce("cut", F.lit(0)).alias("cut")
    )


def _sizes(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")


def _copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    rules = small(stored(thresholds.withColumnRenamed("source", "rule_source"), "mix-thresholds"), BROADCAST_SOURCES)
    joined = docs.join(rules, docs["source"].eqNullSafe(rules["rule_source"]))
    return joined.withColumn("times", (F.col("copies") + (_hash(COARSE + FINE) < F.col("cut")).cast("long")).cast("int"))


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row per document: its words, and the words the mix takes of it, repeats counted.

    The same documents always give the same mix. A null source is a source of
    its own; a null text has no words. Rows that repeat a doc_id are taken alike.
    """
    sizes = _sizes(docs)
    return _copies(sizes, mix_thresholds(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed documents, all columns: each row as often as the mix takes it."""
    thresholds = mix_thresholds(_sizes(docs))
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = _copies(rows, thresholds).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return plan_mix(documents(spark, data_dir))
