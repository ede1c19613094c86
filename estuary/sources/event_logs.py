"""Spark application event logs as a table of parsed events.

An event log is a folder `eventlog_v2_<app id>/` of text files, one JSON event
per line. `read_log_files` reads such folders with their line numbers;
`parse_events` turns lines into typed columns with one `from_json` pass whose
schema Catalyst prunes to the fields a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_DIR_MARK = "eventlog_v2_"

TASK_END = "SparkListenerTaskEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENVIRONMENT = "SparkListenerEnvironmentUpdate"

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()


_STAGE_INFO = T.StructType(
    [
        T.StructField("Stage ID", _L),
        T.StructField("Stage Attempt ID", _L),
        T.StructField("Parent IDs", T.ArrayType(_L)),
        T.StructField("Submission Time", _L),
        T.StructField("Completion Time", _L),
    ]
)

# The fields of the listener events the jobs read, under their logged names.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Event", _S),
        T.StructField("App Name", _S),
        T.StructField("Timestamp", _L),
        T.StructField("Spark Properties", T.MapType(_S, _S)),
        T.StructField("Job ID", _L),
        T.StructField("Submission Time", _L),
        T.StructField("Completion Time", _L),
        T.StructField("Stage IDs", T.ArrayType(_L)),
        T.StructField("Job Result", T.StructType([T.StructField("Result", _S)])),
        T.StructField("Stage ID", _L),
        T.StructField("Stage Attempt ID", _L),
        T.StructField("Stage Info", _STAGE_INFO),
        T.StructField("Task End Reason", T.MapType(_S, _S)),
        T.StructField(
            "Task Info",
            T.StructType(
                [
                    T.StructField("Task ID", _L),
                    T.StructField("Index", _L),
                    T.StructField("Attempt", _L),
                    T.StructField("Executor ID", _S),
                    T.StructField("Launch Time", _L),
                    T.StructField("Finish Time", _L),
                    T.StructField("Failed", _B),
                    T.StructField("Killed", _B),
                    T.StructField("Speculative", _B),
                ]
            ),
        ),
        T.StructField(
            "Task Metrics",
            T.StructType(
                [
                    T.StructField("Executor Run Time", _L),
                    T.StructField("Disk Bytes Spilled", _L),
                    T.StructField("Input Metrics", T.StructType([T.StructField("Bytes Read", _L)])),
                    T.StructField("Shuffle Write Metrics", T.StructType([T.StructField("Shuffle Bytes Written", _L)])),
                ]
            ),
        ),
    ]
)


def app_id_of(path: Column | str) -> Column:
    """The segment after 'eventlog_v2_' up to the next '/'; NULL if absent."""
    p = F.col(path) if isinstance(path, str) else path
    found = F.regexp_extract(p, rf"{LOG_DIR_MARK}([^/]+)", 1)
    return F.when(found != "", found)


def is_json_object(line: Column | str) -> Column:
    """True when the line is exactly one complete JSON object.

    Spark's JSON readers stop after the first value and ignore what follows;
    wrapping the line in brackets makes Jackson tokenize it to the end, so a
    cut-off line, a second value or trailing text fails to give a one-element
    array.
    """
    c = F.col(line) if isinstance(line, str) else line
    one_value = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    braces = c.rlike(r"^\s*\{") & c.rlike(r"\}\s*\z")
    return F.coalesce(braces & one_value, F.lit(False))


def parse_events(lines: DataFrame) -> DataFrame:
    """Lines (file_path, line, ...) to events: adds app_id, ok and the parsed struct `ev`.

    `ok` is False for a line that is not one complete JSON object; such lines
    keep `ev` NULL so no job counts them. The parse sits in a one-element
    explode: the optimizer cannot push a filter on `ev` below it, so each line
    is parsed once, not once for the filter and again for the fields.
    """
    ok = is_json_object("line")
    base = lines.withColumns({"app_id": app_id_of("file_path"), "ok": ok})
    parsed = F.when(F.col("ok"), F.from_json(F.col("line"), EVENT_SCHEMA))
    return base.select("*", F.explode(F.array(parsed)).alias("ev"))


def good_events(lines: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Parsable events; with `kinds`, only events whose Event is one of them.

    Spark's event logging writes the event name as plain text, so a line of
    one of `kinds` contains that name literally. Lines without any of the names
    are dropped by a substring test before any JSON work; the bulky
    environment and task-start lines are never parsed. The parsed Event
    decides for every line that passes.
    """
    if kinds:
        mentions = F.lit(False)
        for kind in kinds:
            mentions = mentions | F.col("line").contains(kind)
        lines = lines.where(mentions)
    ev = parse_events(lines).where(F.col("ok"))
    return ev.where(F.col("ev.Event").isin(*kinds)) if kinds else ev


def task_ends(lines: DataFrame) -> DataFrame:
    """Task-end events with their fields as flat columns."""
    ev = good_events(lines, [TASK_END])
    info = F.col("ev.`Task Info`")
    metrics = F.col("ev.`Task Metrics`")
    reason = F.col("ev.`Task End Reason`")
    cols = {
        "stage_id": F.col("ev.`Stage ID`"),
        "stage_attempt": F.col("ev.`Stage Attempt ID`"),
        "task_id": info["Task ID"],
        "task_index": info["Index"],
        "task_attempt": info["Attempt"],
        "executor_id": info["Executor ID"],
        "launch_ms": info["Launch Time"],
        "finish_ms": info["Finish Time"],
        "failed": info["Failed"],
        "killed": info["Killed"],
        "speculative": info["Speculative"],
        "end_reason": reason["Reason"],
        # Spark writes "Executor ID"; some logs spell it "Executor Id".
        "lost_executor": F.coalesce(reason["Executor ID"], reason["Executor Id"]),
        "run_ms": metrics["Executor Run Time"],
        "bytes_read": metrics["Input Metrics"]["Bytes Read"],
        "shuffle_bytes": metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        "spill_bytes": metrics["Disk Bytes Spilled"],
    }
    return ev.withColumns(cols)


# Largest per-split table (one row per input split) broadcast to every task.
MAX_BROADCAST_SPLITS = 200_000


def _split_bound(df: DataFrame) -> int:
    """Upper bound on a file scan's splits: one per file plus one per scan partition.

    Both numbers come from the driver's file listing; nothing is read.
    """
    try:
        return len(df.inputFiles()) + df.rdd.getNumPartitions()
    except Exception:  # no RDD API (Spark Connect): leave the join to the planner
        return MAX_BROADCAST_SPLITS + 1


def read_log_files(
    spark: SparkSession, root: str | list[str], *, with_line_numbers: bool = True
) -> DataFrame:
    """Every line of every event-log file below `root`: (file_path, line_no, line).

    Files are split across tasks like any text input. Line numbers are exact
    without a shuffle of the lines: rows of one split arrive in file order with
    consecutive `monotonically_increasing_id` values, so a line's number is its
    offset in the split plus the line count of the file's earlier splits,
    which a small per-split table (one row per split) provides. That table is
    broadcast when the file listing bounds its size; for folders with more
    splits than that the lines are joined to it by (file, split) instead.
    """
    paths = [root] if isinstance(root, str) else list(root)
    reader = spark.read.option("recursiveFileLookup", "true")
    raw = (
        reader.text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    if not with_line_numbers:
        return raw.select("file_path", "line")
    splits = raw.groupBy("file_path", "block_start").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    if _split_bound(raw) <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    numbered = raw.join(splits, ["file_path", "block_start"])
    line_no = F.col("row_id") - F.col("first_id") + F.col("lines_before") + F.lit(1)
    return numbered.select("file_path", line_no.cast("bigint").alias("line_no"), "line")


def rebase_paths(lines: DataFrame, read_root: str, canonical_root: str) -> DataFrame:
    """Report file paths under `canonical_root` instead of the folder they were read from.

    For logs copied out of their original store: a file read as
    `<read_root>/job-history/x` is reported as `<canonical_root>job-history/x`.
    """
    root = read_root.split(":", 1)[1] if read_root.startswith("file:") else read_root
    root = "/" + root.lstrip("/")
    pattern = r"^.*?\Q" + root.rstrip("/") + r"\E/?"
    return lines.withColumn("file_path", F.regexp_replace("file_path", pattern, canonical_root))
