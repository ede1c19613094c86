"""Landing-folder ingest: new files are read under a fixed schema and appended to a table.

The sink is Spark's file sink, which records each committed micro-batch in
the table folder's `_spark_metadata` log; readers of the folder (and of the
catalog table over it) see only committed batches, and a restarted stream
resumes from its checkpoint, so every file is appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estuary.operators import tables
from estuary.schemas import LISTING_SCHEMA, REGISTRY_SCHEMA


def start_file_ingest(
    spark: SparkSession,
    source: str,
    *,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = 1000,
    **options: str,
) -> StreamingQuery:
    """Start a stream appending every new file under `source` to the folder `table_path`.

    The returned query
    stops by itself once all files present at its start are processed, in
    micro-batches of at most `max_files_per_trigger` files, so a large
    backlog never becomes one oversized batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source)
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query


def register_table(spark: SparkSession, table: str, table_path: str, schema: T.StructType) -> DataFrame:
    """Expose the sink folder as catalog table `table` (created on first call)."""
    if not tables.table_exists(spark, table):
        tables.ensure_namespace(spark, table)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {tables.quote_name(table)} ({cols}) USING parquet LOCATION '{table_path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def ingest_available(
    spark: SparkSession,
    source: str,
    *,
    schema: T.StructType,
    table: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "csv",
    **options: str,
) -> DataFrame:
    """Process every file that has landed so far, then return the table."""
    query = start_file_ingest(
        spark, source, schema=schema, table_path=table_path, checkpoint=checkpoint, fmt=fmt, **options
    )
    query.awaitTermination()
    return register_table(spark, table, table_path, schema)


def ingest_registry_files(spark: SparkSession, source: str, *, table: str, table_path: str, checkpoint: str) -> DataFrame:
    """Headerless ';'-separated registry files under the fixed 30-column text schema."""
    return ingest_available(
        spark, source, schema=REGISTRY_SCHEMA, table=table, table_path=table_path, checkpoint=checkpoint,
        sep=";", header="false", quote='"', escape='"',
    )


def ingest_listing_files(spark: SparkSession, source: str, *, table: str, table_path: str, checkpoint: str) -> DataFrame:
    """Headed, quoted listing CSV files under the ten named text columns; headers skipped."""
    return ingest_available(
        spark, source, schema=LISTING_SCHEMA, table=table, table_path=table_path, checkpoint=checkpoint,
        sep=",", header="true", quote='"', escape='"', multiLine="true",
    )
