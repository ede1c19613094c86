"""Running aggregates over landing folders, kept exactly across restarts.

Spark's state store holds the totals, one row per key (states, stages, hours),
and gives all of them after each micro-batch. Every batch writes them to a
folder of its own, overwritten if the batch is repeated after a stop, and then
a mark that they are complete; readers take the newest marked batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estuary.schemas import REGISTRY_SCHEMA
from estuary.sources.event_logs import LOG_DIR_MARK, task_ends

# Files in a micro-batch at most, so that a backlog is worked off in batches.
FILES_PER_BATCH = 1000


def _write_totals(sink: str):
    def write(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(f"{sink}/totals/{batch_id}")
        done = totals.sparkSession.range(batch_id, batch_id + 1, 1, 1)
        done.write.mode("overwrite").parquet(f"{sink}/complete/{batch_id}")

    return write


def current_totals(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The totals of the newest complete batch; no rows if there is none yet."""
    try:
        newest = spark.read.schema("id long").parquet(f"{sink}/complete/*").agg(F.max("id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(f"{sink}/totals/{newest}")


def run_aggregation(aggregated: DataFrame, *, sink: str, checkpoint: str) -> DataFrame:
    """Bring the totals up to date with everything that has landed, and return them."""
    query = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_totals(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(aggregated.sparkSession, sink, aggregated.schema)


# ---------------------------------------------------------------- registry state counts

def registry_state_counts_stream(spark: SparkSession, source: str, *, sink: str, checkpoint: str) -> DataFrame:
    """Update per-state row and company-id counts with the registry files landed so far."""
    rows = (
        spark.readStream.schema(REGISTRY_SCHEMA)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .csv(source)
    )
    agg = rows.groupBy("UF").agg(F.count(F.lit(1)).alias("rows"), F.count("CNPJ_BASICO").alias("cnpj_count"))
    return run_aggregation(agg, sink=sink, checkpoint=checkpoint)


# ---------------------------------------------------------------- event-log stage counts

def event_log_stage_counts_stream(spark: SparkSession, log_root: str, *, sink: str, checkpoint: str) -> DataFrame:
    """Update per-stage task counts with the event-log files landed so far below `log_root`.

    Files must land whole: a file is read once, so lines added to it later
    would not be counted.
    """
    lines = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(f"{log_root.rstrip('/')}/{LOG_DIR_MARK}*/*")
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    )
    t = task_ends(lines)
    agg = t.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.sum(F.coalesce(F.col("run_ms"), F.lit(0))).alias("total_run_ms"),
    )
    return run_aggregation(agg, sink=sink, checkpoint=checkpoint)


# ---------------------------------------------------------------- hourly typed-record counts

TYPED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("a", T.LongType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("c", T.StringType()),
        T.StructField("d", T.DateType()),
        T.StructField("e", T.TimestampType()),
    ]
)


def hourly_counts_stream(spark: SparkSession, source: str, *, sink: str, checkpoint: str) -> DataFrame:
    """Update per-hour counts of typed records landed so far as Parquet under `source`.

    No watermark: late records (up to a year late here) must still count in
    their hour, and the state is one row per hour of event time, which the
    time range bounds, not the row count.
    """
    landed = spark.readStream.schema(TYPED_ROWS_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
    rows = landed.parquet(source).where(F.col("e").isNotNull())
    agg = rows.groupBy(F.window("e", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("a").alias("max_a")
    )
    return run_aggregation(agg, sink=sink, checkpoint=checkpoint)
