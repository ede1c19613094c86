"""Jobs over the typed records (a long, b double, c string, d date, e timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.plans.common import load
from estuary.schemas import TYPED_ROWS_DDL
from estuary.sources.files import bind_schema

# percentile_approx accuracy: rank error at most n / accuracy (0.0001 n here).
B_QUANTILE_ACCURACY = 10_000

# Width, in record numbers, of the contiguous blocks the late-arrival scan
# works in. Records are unique per number once repeats are dropped, so no
# block ever holds more than this many rows.
ARRIVAL_BLOCK = 1 << 20


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed records stored in `data_dir`."""
    return load(spark, data_dir, "typed_rows")


def typed_rows_present(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Bind the records to the declared schema by position and print the first 20."""
    bound = bind_schema(typed_rows(spark, data_dir), TYPED_ROWS_DDL)
    if show:
        bound.show(20, truncate=False)
    return bound


TYPED_ROWS_PRESENT_SQL = "SELECT a, b, c, d, timezone('UTC', e) AS e FROM typed_rows"


def _valid_b():
    return F.col("b").isNotNull() & ~F.isnan("b")


def typed_rows_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and b statistics per business date; NaN never enters b_sum or b_max."""
    df = typed_rows(spark, data_dir)
    b = F.when(_valid_b(), F.col("b"))
    return df.groupBy("d").agg(
        F.count(F.lit(1)).alias("rows"), F.count(b).alias("b_count"), F.sum(b).alias("b_sum"), F.max(b).alias("b_max")
    )


TYPED_ROWS_DAY_COUNTS_SQL = """
SELECT d, count(*) AS rows, count(*) FILTER (WHERE b IS NOT NULL AND NOT isnan(b)) AS b_count,
       sum(b) FILTER (WHERE NOT isnan(b)) AS b_sum, max(b) FILTER (WHERE NOT isnan(b)) AS b_max
FROM typed_rows GROUP BY d
"""


def typed_rows_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record number, values exactly as stored.

    Rows equal in `a` are copies, so distinct rows are distinct records. The
    measurement is compared as its text form: Spark normalizes floating-point
    grouping keys (-0.0 would come back as 0.0), text keeps NaN and -0.0 and
    converts back exactly. Only grouping keys are involved, so the plan is a
    hash aggregate rather than a sort.
    """
    df = typed_rows(spark, data_dir)
    distinct = df.select("a", F.col("b").cast("string").alias("b_text"), "c", "d", "e").distinct()
    return distinct.select("a", F.col("b_text").cast("double").alias("b"), "c", "d", "e")


TYPED_ROWS_EXACT_DEDUP_SQL = "SELECT DISTINCT ON (a) a, b, c, d, timezone('UTC', e) AS e FROM typed_rows"


def typed_rows_b_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate 1st, 50th, 99th percentiles of b (NULL and NaN left out)."""
    df = typed_rows(spark, data_dir).where(_valid_b())
    q = F.percentile_approx("b", [0.01, 0.5, 0.99], B_QUANTILE_ACCURACY)
    return df.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99")
    )


def late_arrivals(df: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Records whose event time is more than a day before the latest one seen earlier.

    "Earlier" is a smaller record number. A running maximum over the whole
    table would be one ordered window in a single task; instead the records
    are cut into contiguous blocks of record numbers: each block's maximum is
    aggregated, a prefix maximum runs over the small per-block table, and
    inside a block a window (bounded by the block size) finishes the job.
    """
    rows = df.dropDuplicates(["a"]).select("a", "e", F.floor(F.col("a") / F.lit(block)).alias("blk"))
    per_block = rows.groupBy("blk").agg(F.max("e").alias("blk_max"))
    before = per_block.select(
        "blk", F.max("blk_max").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max")
    )
    inside = Window.partitionBy("blk").orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    scored = rows.withColumn("in_max", F.max("e").over(inside)).join(before, "blk", "left")
    prior = F.greatest("in_max", "prev_max")
    lateness = (F.unix_micros(prior) - F.unix_micros(F.col("e"))) / F.lit(1_000_000.0)
    return scored.where(F.col("e").isNotNull() & (F.col("e") < prior - F.expr("INTERVAL 24 HOURS"))).select(
        "a", "e", lateness.cast("double").alias("lateness_seconds")
    )


def typed_rows_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than a day older than the latest event time seen at a smaller record number."""
    return late_arrivals(typed_rows(spark, data_dir))


TYPED_ROWS_LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT ON (a) a, timezone('UTC', e) AS e FROM typed_rows),
p AS (SELECT a, e, max(e) OVER (ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT a, e, (epoch_us(prior) - epoch_us(e)) / 1000000.0 AS lateness_seconds
FROM p WHERE e IS NOT NULL AND e < prior - INTERVAL 24 HOURS
"""
