"""Reports over Spark application event logs, the jobs a history server answers.

Input is a table of log lines (file_path, line_no, line), read from log files
by `estuary.sources.event_logs.read_log_files` or loaded from Parquet. Lines
are parsed once with a pruned `from_json`; every report is then a partial
aggregate keyed by application, stage, job or executor, so the long-running
application holding a large share of the lines is pre-aggregated on every task.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.operators import tables
from estuary.plans.common import load
from estuary.session import fresh_path
from estuary.sources.event_logs import (
    APP_END,
    APP_START,
    JOB_END,
    JOB_START,
    STAGE_COMPLETED,
    STAGE_SUBMITTED,
    good_events,
    parse_events,
    read_log_files,
    rebase_paths,
    task_ends,
)

# percentile_approx accuracy for run-time percentiles: rank error <= n / accuracy.
RUN_TIME_ACCURACY = 10_000


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log lines."""
    return load(spark, data_dir, "event_log_lines")


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


# ---------------------------------------------------------------- stage statistics


def stage_stats(lines: DataFrame) -> DataFrame:
    """Per (app, stage, attempt): tasks, failures, run time and I/O of task ends."""
    t = task_ends(lines)
    return t.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.sum(_z("run_ms")).alias("total_run_ms"),
        F.max("run_ms").alias("max_run_ms"),
        F.sum(_z("bytes_read")).alias("bytes_read"),
        F.sum(_z("shuffle_bytes")).alias("shuffle_bytes_written"),
        F.sum(_z("spill_bytes")).alias("disk_bytes_spilled"),
    )


def stage_stats_from_logs(spark: SparkSession, log_root: str | list[str]) -> DataFrame:
    """Stage statistics straight from event-log folders (every app directory below the root)."""
    return stage_stats(read_log_files(spark, log_root, with_line_numbers=False))


def event_log_stage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task counts, failures, run time and I/O per (app, stage, attempt)."""
    return stage_stats(log_lines(spark, data_dir))


# DuckDB forms of the shared parsing rules, for the queries stating results.
_D_APP = "nullif(regexp_extract(file_path, 'eventlog_v2_([^/]+)', 1), '')"
_D_EVENTS = f"""
  SELECT file_path, line_no, line, {_D_APP} AS app_id, line::JSON AS j
  FROM event_log_lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
"""
_D_TASKS = f"""
  SELECT app_id, file_path, line_no,
    (j->>'$."Stage ID"')::BIGINT AS stage_id, (j->>'$."Stage Attempt ID"')::BIGINT AS stage_attempt,
    (j->>'$."Task Info"."Task ID"')::BIGINT AS task_id, (j->>'$."Task Info"."Attempt"')::BIGINT AS task_attempt,
    j->>'$."Task Info"."Executor ID"' AS executor_id,
    (j->>'$."Task Info"."Launch Time"')::BIGINT AS launch_ms, (j->>'$."Task Info"."Finish Time"')::BIGINT AS finish_ms,
    (j->>'$."Task Info"."Failed"')::BOOLEAN AS failed, (j->>'$."Task Info"."Killed"')::BOOLEAN AS killed,
    (j->>'$."Task Info"."Speculative"')::BOOLEAN AS speculative,
    j->>'$."Task End Reason"."Reason"' AS end_reason,
    (j->>'$."Task Metrics"."Executor Run Time"')::BIGINT AS run_ms,
    (j->>'$."Task Metrics"."Input Metrics"."Bytes Read"')::BIGINT AS bytes_read,
    (j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')::BIGINT AS shuffle_bytes,
    (j->>'$."Task Metrics"."Disk Bytes Spilled"')::BIGINT AS spill_bytes
  FROM ({_D_EVENTS}) WHERE j->>'$.Event' = 'SparkListenerTaskEnd'
"""

EVENT_LOG_STAGE_STATS_SQL = f"""
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
       sum(coalesce(run_ms, 0))::BIGINT AS total_run_ms, max(run_ms) AS max_run_ms,
       sum(coalesce(bytes_read, 0))::BIGINT AS bytes_read, sum(coalesce(shuffle_bytes, 0))::BIGINT AS shuffle_bytes_written,
       sum(coalesce(spill_bytes, 0))::BIGINT AS disk_bytes_spilled
FROM ({_D_TASKS}) GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- per-app and per-executor reports


def app_summary(lines: DataFrame) -> DataFrame:
    """One row per application: name, start, end, files, lines, jobs, tasks, failures.

    The pass over every line keeps only numeric and boolean aggregates, so it
    runs as a hash aggregate; the application name, a string, comes from the
    few application-start events alone and is joined on afterwards.
    """
    ev = parse_events(lines)
    kind = F.col("ev.Event")
    task_end = kind == "SparkListenerTaskEnd"
    counts = ev.groupBy("app_id").agg(
        F.min(F.when(kind == APP_START, F.col("ev.Timestamp"))).alias("start_ms"),
        F.max(F.when(kind == APP_END, F.col("ev.Timestamp"))).alias("end_ms"),
        F.coalesce(F.max(kind == APP_END), F.lit(False)).alias("finished"),
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("ok")).alias("bad_lines"),
        F.count_distinct(F.when(kind == JOB_START, F.col("ev.`Job ID`"))).alias("jobs"),
        F.count_if(task_end).alias("tasks"),
        F.count_if(task_end & F.col("ev.`Task Info`.Failed")).alias("failed_tasks"),
    )
    names = good_events(lines, [APP_START]).groupBy("app_id").agg(F.min("ev.`App Name`").alias("app_name"))
    out = join_null_safe(counts, names, ["app_id"], "left")
    return out.select(
        "app_id", "app_name", "start_ms", "end_ms", "finished", "files", "lines", "bad_lines", "jobs", "tasks", "failed_tasks"
    )


def event_log_app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per application."""
    return app_summary(log_lines(spark, data_dir))


EVENT_LOG_APP_SUMMARY_SQL = f"""
WITH l AS (
  SELECT {_D_APP} AS app_id, file_path,
         CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
  FROM event_log_lines)
SELECT app_id,
  min(j->>'$."App Name"') FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationStart') AS app_name,
  min((j->>'$.Timestamp')::BIGINT) FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationStart') AS start_ms,
  max((j->>'$.Timestamp')::BIGINT) FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationEnd') AS end_ms,
  count(*) FILTER (WHERE j->>'$.Event' = 'SparkListenerApplicationEnd') > 0 AS finished,
  count(DISTINCT file_path) AS files, count(*) AS lines, count(*) FILTER (WHERE j IS NULL) AS bad_lines,
  count(DISTINCT (j->>'$."Job ID"')::BIGINT) FILTER (WHERE j->>'$.Event' = 'SparkListenerJobStart') AS jobs,
  count(*) FILTER (WHERE j->>'$.Event' = 'SparkListenerTaskEnd') AS tasks,
  count(*) FILTER (WHERE j->>'$.Event' = 'SparkListenerTaskEnd' AND (j->>'$."Task Info"."Failed"')::BOOLEAN) AS failed_tasks
FROM l GROUP BY app_id
"""


def event_log_task_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task ends per (app, end reason), with how many were failures."""
    t = task_ends(log_lines(spark, data_dir))
    return t.groupBy("app_id", F.col("end_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("task_ends"), F.count_if(F.col("failed")).alias("failed")
    )


EVENT_LOG_TASK_FAILURE_REASONS_SQL = f"""
SELECT app_id, end_reason AS reason, count(*) AS task_ends, count(*) FILTER (WHERE failed) AS failed
FROM ({_D_TASKS}) GROUP BY 1, 2
"""


def event_log_executor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (app, executor): tasks, failures, total run time and active span."""
    t = task_ends(log_lines(spark, data_dir))
    return t.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.sum(_z("run_ms")).alias("total_run_ms"),
        F.min("launch_ms").alias("first_launch_ms"),
        F.max("finish_ms").alias("last_finish_ms"),
    )


EVENT_LOG_EXECUTOR_STATS_SQL = f"""
SELECT app_id, executor_id, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
       sum(coalesce(run_ms, 0))::BIGINT AS total_run_ms, min(launch_ms) AS first_launch_ms, max(finish_ms) AS last_finish_ms
FROM ({_D_TASKS}) GROUP BY 1, 2
"""


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where NULL matches NULL (a NULL app or stage is still a group)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{k}" for k in keys])


def event_log_stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and longest successful task run time per stage attempt, and their ratio.

    Task ends are counted per run time first, so the running sums that find the
    median see each distinct run time of a stage once, not its tasks.
    """
    keys = ["app_id", "stage_id", "stage_attempt"]
    t = task_ends(log_lines(spark, data_dir)).where(
        (F.col("failed") == F.lit(False)) & (F.col("killed") == F.lit(False)) & F.col("run_ms").isNotNull()
    )
    per_value = t.groupBy(*keys, "run_ms").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("run_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumns({"n": F.sum("c").over(group), "upto": F.sum("c").over(upto)})
    out = ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("upto") >= F.ceil(F.col("n") / 2), F.col("run_ms"))).alias("median_run_ms"),
        F.max("run_ms").alias("max_run_ms"),
    )
    ratio = F.when(F.col("median_run_ms") != 0, F.col("max_run_ms").cast("double") / F.col("median_run_ms"))
    return out.withColumn("skew_ratio", ratio)


EVENT_LOG_STAGE_SKEW_SQL = f"""
WITH t AS (SELECT * FROM ({_D_TASKS}) WHERE failed = false AND killed = false AND run_ms IS NOT NULL),
r AS (SELECT app_id, stage_id, stage_attempt, run_ms,
             row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt ORDER BY run_ms) AS rk,
             count(*) OVER (PARTITION BY app_id, stage_id, stage_attempt) AS n FROM t)
SELECT app_id, stage_id, stage_attempt, max(n) AS n, max(run_ms) FILTER (WHERE rk = ceil(n / 2.0)) AS median_run_ms,
       max(run_ms) AS max_run_ms,
       CASE WHEN max(run_ms) FILTER (WHERE rk = ceil(n / 2.0)) <> 0
            THEN max(run_ms)::DOUBLE / max(run_ms) FILTER (WHERE rk = ceil(n / 2.0)) END AS skew_ratio
FROM r GROUP BY 1, 2, 3
"""


def event_log_run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 95th percentile of task run time per app."""
    t = task_ends(log_lines(spark, data_dir)).where(F.col("run_ms").isNotNull())
    q = F.percentile_approx("run_ms", [0.5, 0.95], RUN_TIME_ACCURACY)
    return t.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "app_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


def event_log_executor_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: task ends lost with their executor, executors lost, run time lost.

    A task end whose reason is 'ExecutorLostFailure' names the lost executor;
    its run time (0 when not recorded) is work the application paid twice.
    """
    t = task_ends(log_lines(spark, data_dir)).where(F.col("end_reason") == "ExecutorLostFailure")
    return t.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("lost_task_ends"),
        F.count_distinct("lost_executor").alias("lost_executors"),
        F.sum(_z("run_ms")).alias("lost_run_ms"),
    )


EVENT_LOG_EXECUTOR_LOSS_SQL = f"""
SELECT app_id, count(*) AS lost_task_ends, count(DISTINCT lost_executor) AS lost_executors,
       sum(coalesce(run_ms, 0))::BIGINT AS lost_run_ms
FROM (SELECT *, coalesce(j->>'$."Task End Reason"."Executor ID"', j->>'$."Task End Reason"."Executor Id"') AS lost_executor FROM (
  SELECT app_id, (j->>'$."Task Metrics"."Executor Run Time"')::BIGINT AS run_ms, j
  FROM ({_D_EVENTS}) WHERE j->>'$.Event' = 'SparkListenerTaskEnd'
    AND j->>'$."Task End Reason"."Reason"' = 'ExecutorLostFailure'))
GROUP BY app_id
"""


def event_log_killed_task_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage attempt with killed or speculative tasks: how many, and the run time killed tasks used."""
    t = task_ends(log_lines(spark, data_dir))
    out = t.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count_if(F.col("speculative")).alias("speculative_tasks"),
        F.count_if(F.col("killed")).alias("killed_tasks"),
        F.sum(F.when(F.col("killed"), _z("run_ms")).otherwise(F.lit(0))).alias("killed_run_ms"),
    )
    return out.where((F.col("speculative_tasks") > 0) | (F.col("killed_tasks") > 0))


EVENT_LOG_KILLED_TASK_COST_SQL = f"""
SELECT app_id, stage_id, stage_attempt, count(*) FILTER (WHERE speculative) AS speculative_tasks,
       count(*) FILTER (WHERE killed) AS killed_tasks,
       coalesce(sum(CASE WHEN killed THEN coalesce(run_ms, 0) ELSE 0 END), 0)::BIGINT AS killed_run_ms
FROM ({_D_TASKS}) GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE speculative) > 0 OR count(*) FILTER (WHERE killed) > 0
"""


def event_log_stage_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages that ran more than one attempt, with the task failures and run time across attempts."""
    t = task_ends(log_lines(spark, data_dir))
    out = t.groupBy("app_id", "stage_id").agg(
        F.count_distinct("stage_attempt").alias("attempts"),
        F.count(F.lit(1)).alias("task_ends"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.sum(_z("run_ms")).alias("total_run_ms"),
    )
    return out.where(F.col("attempts") > 1)


EVENT_LOG_STAGE_RETRIES_SQL = f"""
SELECT app_id, stage_id, count(DISTINCT stage_attempt) AS attempts, count(*) AS task_ends,
       count(*) FILTER (WHERE failed) AS failed_tasks, sum(coalesce(run_ms, 0))::BIGINT AS total_run_ms
FROM ({_D_TASKS}) GROUP BY 1, 2 HAVING count(DISTINCT stage_attempt) > 1
"""


# ---------------------------------------------------------------- bad lines


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one complete JSON object, with their length and file state."""
    ev = parse_events(lines).where(~F.col("ok"))
    return ev.select(
        "file_path",
        "line_no",
        F.length("line").cast("int").alias("line_length"),
        F.col("file_path").endswith(".inprogress").alias("in_progress"),
    )


def event_log_unparsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparsable log lines to a quarantine table and return it."""
    out = unparsed_lines(log_lines(spark, data_dir))
    name = tables.free_table_name(spark, "quarantine.event_log_lines")
    return tables.create_table(out, name, location=fresh_path(spark, "quarantine-event-lines"))


EVENT_LOG_UNPARSED_LINES_SQL = """
SELECT file_path, line_no, CAST(length(line) AS INTEGER) AS line_length, ends_with(file_path, '.inprogress') AS in_progress
FROM event_log_lines
WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line::JSON) END, '') <> 'OBJECT'
"""


# ---------------------------------------------------------------- jobs and stages


def job_durations(lines: DataFrame) -> DataFrame:
    """Per (app, job) with a start event: submission, completion, duration, stages, result."""
    ev = good_events(lines, [JOB_START, JOB_END])
    starts = (
        ev.where(F.col("ev.Event") == JOB_START)
        .groupBy("app_id", F.col("ev.`Job ID`").alias("job_id"))
        .agg(
            F.min("ev.`Submission Time`").alias("submit_ms"),
            F.max(F.size("ev.`Stage IDs`")).cast("int").alias("stages"),
        )
    )
    ends = (
        ev.where(F.col("ev.Event") == JOB_END)
        .groupBy("app_id", F.col("ev.`Job ID`").alias("job_id"))
        .agg(
            F.max("ev.`Completion Time`").alias("completion_ms"),
            F.max("ev.`Job Result`.Result").alias("result"),
        )
    )
    j = join_null_safe(starts, ends, ["app_id", "job_id"], "left")
    return j.select(
        "app_id",
        "job_id",
        "submit_ms",
        "completion_ms",
        (F.col("completion_ms") - F.col("submit_ms")).alias("duration_ms"),
        "stages",
        "result",
    )


def event_log_job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission, completion, duration, stage count and result per (app, job)."""
    return job_durations(log_lines(spark, data_dir))


EVENT_LOG_JOB_DURATIONS_SQL = f"""
WITH e AS ({_D_EVENTS}),
s AS (SELECT app_id, (j->>'$."Job ID"')::BIGINT AS job_id, min((j->>'$."Submission Time"')::BIGINT) AS submit_ms,
             CAST(max(json_array_length(j->'$."Stage IDs"')) AS INTEGER) AS stages
      FROM e WHERE j->>'$.Event' = 'SparkListenerJobStart' GROUP BY 1, 2),
f AS (SELECT app_id, (j->>'$."Job ID"')::BIGINT AS job_id, max((j->>'$."Completion Time"')::BIGINT) AS completion_ms,
             max(j->>'$."Job Result"."Result"') AS result
      FROM e WHERE j->>'$.Event' = 'SparkListenerJobEnd' GROUP BY 1, 2)
SELECT s.app_id, s.job_id, submit_ms, completion_ms, completion_ms - submit_ms AS duration_ms, stages, result
FROM s LEFT JOIN f ON s.app_id IS NOT DISTINCT FROM f.app_id AND s.job_id IS NOT DISTINCT FROM f.job_id
"""


def _longest_chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Longest duration-weighted chain through one job's stage graph.

    `pdf` holds one row per stage of the job: stage_id, duration_ms and
    parents (parent stage ids, any job). Edges to stages outside the job are
    ignored. Iterative depth-first evaluation, so deep chains cannot overflow
    the Python stack; a malformed cycle is cut where it closes.
    """
    dur = {int(s): int(d) for s, d in zip(pdf["stage_id"], pdf["duration_ms"])}
    parents = {
        int(s): [int(p) for p in (ps if ps is not None else []) if p is not None and int(p) in dur and int(p) != int(s)]
        for s, ps in zip(pdf["stage_id"], pdf["parents"])
    }
    best: dict[int, int] = {}
    for root in dur:
        if root in best:
            continue
        stack = [(root, False)]
        on_path: set[int] = set()
        while stack:
            node, expanded = stack.pop()
            if expanded:
                on_path.discard(node)
                best[node] = dur[node] + max((best.get(p, 0) for p in parents[node] if p in best), default=0)
                continue
            if node in best:
                continue
            on_path.add(node)
            stack.append((node, True))
            for p in parents[node]:
                if p not in best and p not in on_path:
                    stack.append((p, False))
    return pd.DataFrame(
        {
            "app_id": [pdf["app_id"].iloc[0]],
            "job_id": [pdf["job_id"].iloc[0]],
            "critical_path_ms": [max(best.values()) if best else 0],
        }
    )


def stage_critical_path(lines: DataFrame) -> DataFrame:
    """Per job, the largest summed stage duration along a chain of dependent stages.

    Stage durations and parent lists are aggregated per (app, stage) with the
    DataFrame API and written once to the shared folder (one small row per job
    stage). Each job is then walked by a topological longest-path pass in pandas.
    Its stage list arrived in one log line, so one job always fits one call.
    """
    spark = lines.sparkSession
    scratch = fresh_path(spark, "critical-path")
    ev = good_events(lines, [JOB_START, STAGE_SUBMITTED, STAGE_COMPLETED])
    jobs = ev.where(F.col("ev.Event") == JOB_START).select(
        "app_id", F.col("ev.`Job ID`").alias("job_id"), F.explode_outer("ev.`Stage IDs`").alias("stage_id")
    ).dropDuplicates(["app_id", "job_id", "stage_id"])
    info = ev.where(F.col("ev.Event").isin(STAGE_SUBMITTED, STAGE_COMPLETED)).select(
        "app_id", F.col("ev.Event").alias("kind"), F.col("ev.`Stage Info`").alias("si")
    )
    stages = info.groupBy("app_id", F.col("si.`Stage ID`").alias("stage_id")).agg(
        (
            F.max(F.when(F.col("kind") == STAGE_COMPLETED, F.col("si.`Completion Time`")))
            - F.min(F.when(F.col("kind") == STAGE_COMPLETED, F.col("si.`Submission Time`")))
        ).alias("duration_ms"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce(F.col("si.`Parent IDs`"), F.array().cast("array<bigint>"))))).alias("parents"),
    )
    per_stage = join_null_safe(jobs, stages, ["app_id", "stage_id"], "left").select(
        "app_id", "job_id", "stage_id", F.coalesce("duration_ms", F.lit(0)).alias("duration_ms"), "parents"
    )
    per_stage.write.parquet(f"{scratch}/job_stages")
    per_stage = spark.read.parquet(f"{scratch}/job_stages")
    with_stage = per_stage.where(F.col("stage_id").isNotNull())
    paths = with_stage.groupBy("app_id", "job_id").applyInPandas(
        _longest_chain, schema="app_id string, job_id bigint, critical_path_ms bigint"
    )
    # Jobs listing no stage still get a row, with an empty path.
    empty = per_stage.groupBy("app_id", "job_id").agg(F.count("stage_id").alias("k")).where("k = 0")
    return paths.unionByName(empty.select("app_id", "job_id", F.lit(0).cast("bigint").alias("critical_path_ms")))


def event_log_stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest duration-weighted chain of dependent stages per job."""
    return stage_critical_path(log_lines(spark, data_dir))


EVENT_LOG_STAGE_CRITICAL_PATH_SQL = f"""
WITH RECURSIVE e AS ({_D_EVENTS}),
js AS (SELECT DISTINCT app_id, (j->>'$."Job ID"')::BIGINT AS job_id, unnest(from_json(j->'$."Stage IDs"', '["BIGINT"]')) AS stage_id
       FROM e WHERE j->>'$.Event' = 'SparkListenerJobStart'),
si AS (SELECT app_id, j->>'$.Event' AS kind, (j->>'$."Stage Info"."Stage ID"')::BIGINT AS stage_id,
              (j->>'$."Stage Info"."Submission Time"')::BIGINT AS sub, (j->>'$."Stage Info"."Completion Time"')::BIGINT AS comp,
              from_json(j->'$."Stage Info"."Parent IDs"', '["BIGINT"]') AS parents
       FROM e WHERE j->>'$.Event' IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted')),
dur AS (SELECT app_id, stage_id, coalesce(max(comp) FILTER (WHERE kind = 'SparkListenerStageCompleted')
                                 - min(sub) FILTER (WHERE kind = 'SparkListenerStageCompleted'), 0) AS d
        FROM si GROUP BY 1, 2),
edge AS (SELECT DISTINCT si.app_id, si.stage_id AS child, unnest(si.parents) AS parent FROM si),
node AS (SELECT js.app_id, js.job_id, js.stage_id, coalesce(dur.d, 0) AS d FROM js
         LEFT JOIN dur ON js.app_id = dur.app_id AND js.stage_id = dur.stage_id),
jedge AS (SELECT c.app_id, c.job_id, c.stage_id AS child, p.stage_id AS parent FROM node c
          JOIN edge ON edge.app_id = c.app_id AND edge.child = c.stage_id
          JOIN node p ON p.app_id = c.app_id AND p.job_id = c.job_id AND p.stage_id = edge.parent
          WHERE p.stage_id <> c.stage_id),
walk(app_id, job_id, stage_id, total, depth) AS (
  SELECT app_id, job_id, stage_id, d, 0 FROM node
  UNION ALL
  SELECT w.app_id, w.job_id, jedge.child, w.total + n.d, w.depth + 1 FROM walk w
  JOIN jedge ON jedge.app_id = w.app_id AND jedge.job_id = w.job_id AND jedge.parent = w.stage_id
  JOIN node n ON n.app_id = w.app_id AND n.job_id = w.job_id AND n.stage_id = jedge.child
  WHERE w.depth < 200)
SELECT app_id, job_id, max(total)::BIGINT AS critical_path_ms FROM walk GROUP BY 1, 2
"""


# ---------------------------------------------------------------- incremental task table


TASK_TABLE_COLUMNS = [
    "file_path",
    "line_no",
    "app_id",
    "stage_id",
    "stage_attempt",
    "task_id",
    "task_attempt",
    "executor_id",
    "failed",
    "killed",
    "speculative",
    "end_reason",
    "run_ms",
    "bytes_read",
]


def task_rows(lines: DataFrame) -> DataFrame:
    """Task-end events as rows of the task table."""
    return task_ends(lines).select(*TASK_TABLE_COLUMNS)


# Table property naming the stored list of log files, with their lengths, that the table already holds.
READ_FILES = "estuary.log_files_read"


def update_task_table(spark: SparkSession, log_root: str, table: str, *, canonical_root: str | None = None) -> DataFrame:
    """Add the task-end lines of new or grown log files to `table`; create it on first use.

    A file is read again if its path and length are not in the list kept from
    the last finished run, whatever its timestamp says, so files that arrive
    late are found. Of these files, only lines not stored yet are appended:
    a run after a stop, even one in the middle of an append, neither loses nor
    repeats a line. With `canonical_root`, paths are stored as `rebase_paths`
    reports them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(log_root)
    listing = fresh_path(spark, "log-files")
    files.select("path", "length", F.col("_metadata.file_path").alias("file_path")).write.parquet(listing)
    canonical = (lambda df: df) if canonical_root is None else (lambda df: rebase_paths(df, log_root, canonical_root))
    if not tables.table_exists(spark, table):
        lines = canonical(read_log_files(spark, log_root))
        tables.create_table(task_rows(lines), table, location=fresh_path(spark, "task-table"))
    else:
        changed = spark.read.parquet(listing)
        if known := tables.get_property(spark, table, READ_FILES):
            changed = changed.join(spark.read.parquet(known), ["path", "length"], "left_anti")
        changed = canonical(changed).collect()  # what is new since the last run
        if changed:
            lines = canonical(read_log_files(spark, [r["path"] for r in changed]))
            held = spark.table(table).where(F.col("file_path").isin([r["file_path"] for r in changed]))
            new = task_rows(lines).join(held.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
            tables.append(new.select(*TASK_TABLE_COLUMNS), table)
    tables.set_property(spark, table, READ_FILES, listing)
    return spark.table(table)


EVENT_LOG_TASK_TABLE_SQL = f"""
SELECT file_path, line_no, app_id, stage_id, stage_attempt, task_id, task_attempt, executor_id, failed, killed,
       speculative, end_reason, run_ms, bytes_read
FROM ({_D_TASKS})
"""
