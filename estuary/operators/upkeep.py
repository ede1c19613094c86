"""Keeping stored tables in shape: merging small files, taking a load back, publishing a whole new release.

All of these write a new generation of the table beside the old one and then
move the table there, see `estuary.operators.tables`. A job that fails or is
stopped leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.operators import tables
from estuary.session import stored

#: Table property that lists the loads since the table was last rewritten, oldest first.
LOADS = "estuary.loads"


def table_files(spark: SparkSession, name: str) -> DataFrame:
    """(path, size in bytes) of the table's files that hold rows; only file footers are read."""
    meta = spark.table(tables.resolve_name(spark, name)).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    return meta.groupBy("path").agg(F.first("size").alias("size"))


# ---------------------------------------------------------------- compaction


def compact(spark: SparkSession, name: str, target_bytes: int = 256 << 20) -> tuple[int, int]:
    """Rewrite a table left in many small files into fewer ones of about `target_bytes`; returns the file counts before and after.

    Stored sizes decide how many files are needed. If the table already has no
    more than that, nothing is written. Otherwise Spark packs neighbouring small
    files into one task each, which writes them as one file: no row is shuffled,
    and rows keep their order within a file, repeated ones included. The table
    moves to the new files only if they hold as many rows as before.
    """
    name = tables.resolve_name(spark, name)
    before, size = table_files(spark, name).agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    needed = max(1, -(-size // target_bytes))
    if before <= needed:
        return before, before
    packing = spark.newSession()  # has its own settings and the same tables
    packing.conf.set("spark.sql.files.maxPartitionBytes", target_bytes)
    packing.conf.set("spark.sql.files.openCostInBytes", 0)
    packing.conf.set("spark.sql.files.minPartitionNum", 1)
    packed = packing.table(name)
    packed = packed.coalesce(min(before, max(needed, packed.rdd.getNumPartitions())))
    rows = spark.table(name).count()

    def same_rows(written: DataFrame) -> str | None:
        found = written.count()
        return None if found == rows else f"{found} rows were written instead of {rows}"

    if reason := switch_if(spark, name, packed, same_rows):
        raise RuntimeError(f"{name} was not compacted: {reason}")
    return before, table_files(spark, name).count()


# ---------------------------------------------------------------- switching after a check


def switch_if(spark: SparkSession, name: str, df: DataFrame, problem: Callable[[DataFrame], str | None]) -> str | None:
    """Make `df` the table's contents, but only if `problem` finds none in it once it is stored; returns the problem.

    The rows are stored apart from the table and checked as stored, so what was
    checked is what readers get, all at once. Refused rows stay where they
    were written, for inspection.
    """
    name = tables.resolve_name(spark, name)
    new = tables._write_generation(spark, name, df.select(*spark.table(name).columns))
    schema = spark.table(name).schema
    found = problem(spark.read.schema(schema).format(tables._detail(spark, name, "Provider") or "parquet").load(new))
    if found is None:
        tables._move_to(spark, name, new)
    return found


# ---------------------------------------------------------------- loads that can be taken back


def _loads(spark: SparkSession, name: str) -> list[dict]:
    return json.loads(tables.get_property(spark, name, LOADS) or "[]")


def load_rows(df: DataFrame, name: str) -> str:
    """Append rows as a load of its own, and return its id, by which `undo_load` takes it back.

    The files that the table has before the load are recorded first. So even a
    load that was stopped halfway can be taken back.
    """
    spark = df.sparkSession
    load = uuid.uuid4().hex
    place = tables.table_location(spark, name)
    files = stored(table_files(spark, name).select("path"), "files-before-load")
    entry = {"id": load, "table": place, "before": files.inputFiles()[0].rsplit("/", 1)[0]}
    kept = [e for e in _loads(spark, name) if e["table"] == place or e.get("undone")]
    tables.set_property(spark, name, LOADS, json.dumps([*kept, entry]))
    tables.append(df, name)
    return load


def undo_load(spark: SparkSession, name: str, load: str) -> bool:
    """Take one load back, and nothing else; returns whether the table changed.

    Rows are told apart by the files they were loaded in, not by their values:
    rows that other loads brought stay, however often they are repeated. Undoing
    a load again changes nothing. A load can't be undone once the table was
    rewritten after it, by an update, a compaction or another undo.
    """
    loads = _loads(spark, name)
    at = next((i for i, e in enumerate(loads) if e["id"] == load), None)
    if at is None:
        raise ValueError(f"{name} has no load {load}")
    if loads[at].get("undone"):
        return False
    if loads[at]["table"] != tables.table_location(spark, name):
        raise ValueError(f"{name} was rewritten after load {load}, which can no longer be undone")
    later = next((e for e in loads[at + 1 :] if not e.get("undone")), None)
    until = spark.read.parquet(later["before"]) if later else table_files(spark, name).select("path")
    added = until.join(spark.read.parquet(loads[at]["before"]), "path", "left_anti")
    rows = spark.table(tables.resolve_name(spark, name)).withColumn("path", F.col("_metadata.file_path"))
    left = rows.join(stored(added, "files-of-load"), "path", "left_anti").drop("path")
    loads[at]["undone"] = True
    tables.replace_contents(spark, name, left)
    tables.set_property(spark, name, LOADS, json.dumps(loads))
    return True
