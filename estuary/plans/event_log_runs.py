"""Reports that compare tasks or whole runs with one another: concurrency, speculation, run history, settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.plans.common import load
from estuary.plans.event_logs import _D_EVENTS, _D_TASKS, log_lines
from estuary.sources.event_logs import APP_END, APP_START, ENVIRONMENT, good_events, task_ends

# Times are summed within blocks of this length, then over blocks; it bounds the rows of a window.
BLOCK_MS = 600_000


def task_concurrency(lines: DataFrame) -> DataFrame:
    """Per application: how many tasks ran at once at most, since when, the busy time, and how many ran on average in it.

    A task runs from its launch up to, but not including, its finish. Launches
    and finishes are counted per millisecond. Within each block of time the
    running sum gives the level relative to the block's start; a block is then
    one row, and a second running sum over blocks gives the true levels. So no
    window holds all tasks of an application, however long it runs.
    """
    t = task_ends(lines).where("finish_ms > launch_ms")
    ends = F.array(*[F.struct(F.col(c).alias("ms"), F.lit(d).alias("delta")) for c, d in (("launch_ms", 1), ("finish_ms", -1))])
    steps = t.select("app_id", F.explode(ends).alias("s")).groupBy("app_id", "s.ms").agg(F.sum("s.delta").alias("delta"))
    steps = steps.withColumn("block", F.floor(F.col("ms") / BLOCK_MS))
    inside = Window.partitionBy("app_id", "block").orderBy("ms")
    steps = steps.withColumns({"level": F.sum("delta").over(inside), "lasts": F.coalesce(F.lead("ms").over(inside) - F.col("ms"), F.lit(0))})
    levels = steps.groupBy("app_id", "block", "level").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.sum("lasts").alias("lasts"), F.sum("delta").alias("delta")
    )
    blocks = levels.groupBy("app_id", "block").agg(
        F.max(F.struct("level", (-F.col("first")).alias("at"))).alias("peak"),
        F.min(F.struct("level", "lasts")).alias("low"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("delta").alias("delta"),
        F.sum(F.col("level") * F.col("lasts")).alias("task_ms"),
    )
    run = Window.partitionBy("app_id").orderBy("block")
    before, after = F.sum("delta").over(run) - F.col("delta"), F.sum("delta").over(run)
    blocks = blocks.withColumns({"before": before, "after": after, "gap": F.coalesce(F.lead("first").over(run) - F.col("last"), F.lit(0))})
    length = F.col("last") - F.col("first")
    idle = F.when(F.col("before") + F.col("low.level") == 0, F.col("low.lasts")).otherwise(0)
    out = blocks.groupBy("app_id").agg(
        F.max(F.struct((F.col("before") + F.col("peak.level")).alias("tasks"), F.col("peak.at").alias("at"))).alias("peak"),
        F.sum(length - idle + F.when(F.col("after") > 0, F.col("gap")).otherwise(0)).alias("busy_ms"),
        F.sum(F.col("task_ms") + F.col("before") * length + F.col("after") * F.col("gap")).alias("task_ms"),
    )
    mean = F.col("task_ms").cast("double") / F.col("busy_ms")
    return out.select("app_id", F.col("peak.tasks").alias("peak_tasks"), (-F.col("peak.at")).alias("peak_at_ms"), "busy_ms", mean.alias("mean_tasks"))


def event_log_task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks running at once per application, to size its cluster."""
    return task_concurrency(log_lines(spark, data_dir))


EVENT_LOG_TASK_CONCURRENCY_SQL = f"""
WITH t AS (SELECT app_id, launch_ms, finish_ms FROM ({_D_TASKS}) WHERE finish_ms > launch_ms),
s AS (SELECT app_id, ms, sum(d) AS d FROM (SELECT app_id, launch_ms AS ms, 1 AS d FROM t UNION ALL SELECT app_id, finish_ms, -1 FROM t) GROUP BY 1, 2),
r AS (SELECT app_id, ms, sum(d) OVER w AS n, lead(ms) OVER w - ms AS lasts FROM s WINDOW w AS (PARTITION BY app_id ORDER BY ms))
SELECT app_id, max(n)::BIGINT AS peak_tasks, arg_max(ms, (n, -ms)) AS peak_at_ms, (sum(lasts) FILTER (WHERE n > 0))::BIGINT AS busy_ms,
       sum(n * lasts) / sum(lasts) FILTER (WHERE n > 0) AS mean_tasks
FROM r GROUP BY app_id
"""


# ---------------------------------------------------------------- speculation


def speculation_outcome(lines: DataFrame) -> DataFrame:
    """Per stage attempt with speculative copies: who finished first, and the run time the copies saved or wasted.

    Attempts at the same task index compete. The winner is the successful one
    that finished first (ties: the smaller task id). A copy that won saved what
    the longest killed original had run beyond it; every other copy wasted its
    own time.
    """
    duration = F.col("finish_ms") - F.col("launch_ms")
    t = task_ends(lines).withColumns({"copy": F.coalesce("speculative", F.lit(False)), "ms": F.coalesce(duration, F.lit(0))})
    finished = F.struct(F.isnull("finish_ms").alias("unknown"), "finish_ms", "task_id", "copy", "ms")
    stage = ["app_id", "stage_id", "stage_attempt"]
    tasks = t.groupBy(*stage, "task_index").agg(
        F.bool_or("copy").alias("speculated"),
        F.min(F.when(F.col("end_reason") == "Success", finished)).alias("winner"),
        F.max(F.when(F.col("killed") & ~F.col("copy"), F.col("ms"))).alias("killed_ms"),
        F.sum(F.when(F.col("copy"), F.col("ms")).otherwise(0)).alias("copies_ms"),
    )
    won = F.coalesce("winner.copy", F.lit(False))
    winner_ms = F.when(won, F.col("winner.ms")).otherwise(0)
    return tasks.where("speculated").groupBy(*stage).agg(
        F.count("*").alias("speculated"),
        F.count_if(won).alias("copy_won"),
        F.count_if(~F.col("winner.copy")).alias("original_won"),
        F.count_if(F.isnull("winner")).alias("undecided"),
        F.sum(F.when(won, F.greatest(F.coalesce("killed_ms", F.lit(0)) - winner_ms, F.lit(0))).otherwise(0)).alias("saved_ms"),
        F.sum(F.col("copies_ms") - winner_ms).alias("wasted_ms"),
    )


def event_log_speculation_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of speculation over the logs of applications with and without it."""
    return speculation_outcome(log_lines(spark, data_dir).unionByName(load(spark, data_dir, "speculation_log_lines")))


_D_ALL_LINES = "(SELECT file_path, line_no, line FROM event_log_lines UNION ALL SELECT file_path, line_no, line FROM speculation_log_lines)"
EVENT_LOG_SPECULATION_OUTCOME_SQL = f"""
WITH t AS (
  SELECT *, coalesce(speculative, false) AS copy, coalesce(finish_ms - launch_ms, 0) AS ms
  FROM ({_D_TASKS.replace("j->>'$.\"Task End Reason\".\"Reason\"' AS end_reason",
                          "j->>'$.\"Task End Reason\".\"Reason\"' AS end_reason, (j->>'$.\"Task Info\".\"Index\"')::BIGINT AS idx").replace("FROM event_log_lines", "FROM " + _D_ALL_LINES)})),
w AS (SELECT *, row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt, idx
        ORDER BY coalesce(end_reason = 'Success', false) DESC, finish_ms NULLS LAST, task_id) = 1 AND coalesce(end_reason = 'Success', false) AS won FROM t),
p AS (SELECT app_id, stage_id, stage_attempt, idx, bool_or(won AND copy) AS copy_won, bool_or(won AND NOT copy) AS original_won,
             max(ms) FILTER (WHERE killed AND NOT copy) AS killed_ms, sum(ms) FILTER (WHERE won) AS won_ms,
             coalesce(sum(ms) FILTER (WHERE copy AND NOT won), 0) AS wasted
      FROM w GROUP BY ALL HAVING bool_or(copy))
SELECT app_id, stage_id, stage_attempt, count(*) AS speculated, count(*) FILTER (WHERE copy_won) AS copy_won,
       count(*) FILTER (WHERE original_won) AS original_won, count(*) FILTER (WHERE NOT copy_won AND NOT original_won) AS undecided,
       sum(CASE WHEN copy_won THEN greatest(coalesce(killed_ms, 0) - won_ms, 0) ELSE 0 END)::BIGINT AS saved_ms, sum(wasted)::BIGINT AS wasted_ms
FROM p GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- runs of the same application


def run_history(lines: DataFrame) -> DataFrame:
    """Each finished run beside the mean duration of the earlier runs of the same name.

    Runs are ordered by start time, then application id. The first has no mean;
    slowdown is the run's duration over that mean.
    """
    ev = good_events(lines, [APP_START, APP_END])
    start = (F.col("ev.Event") == APP_START) & F.col("ev.`App Name`").isNotNull()
    runs = ev.where("app_id IS NOT NULL").groupBy("app_id").agg(
        F.min(F.when(start, F.struct(F.col("ev.Timestamp").alias("ms"), F.col("ev.`App Name`").alias("name")))).alias("start"),
        F.max(F.when(F.col("ev.Event") == APP_END, F.col("ev.Timestamp"))).alias("end_ms"),
    )
    runs = runs.select("app_id", F.col("start.name").alias("app_name"), F.col("start.ms").alias("start_ms"), (F.col("end_ms") - F.col("start.ms")).alias("duration_ms"))
    runs = runs.where("duration_ms IS NOT NULL")
    order = Window.partitionBy("app_name").orderBy("start_ms", "app_id")
    earlier = F.avg("duration_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumns({"run_no": F.row_number().over(order).cast("long"), "earlier_mean_ms": earlier}).select(
        "app_id", "app_name", "run_no", "start_ms", "duration_ms", "earlier_mean_ms",
        F.when(F.col("earlier_mean_ms") != 0, F.col("duration_ms") / F.col("earlier_mean_ms")).alias("slowdown"),
    )


def event_log_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished run compared with the earlier runs of its application."""
    return run_history(log_lines(spark, data_dir))


EVENT_LOG_RUN_HISTORY_SQL = f"""
WITH e AS (SELECT app_id, j->>'$.Event' AS event, j->>'$."App Name"' AS name, (j->>'$.Timestamp')::BIGINT AS ms FROM ({_D_EVENTS})),
r AS (SELECT app_id, min(name) AS app_name, min(ms) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
             max(ms) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms
      FROM e WHERE event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd') GROUP BY 1),
h AS (SELECT *, end_ms - start_ms AS duration_ms FROM r WHERE app_name IS NOT NULL AND end_ms - start_ms IS NOT NULL),
m AS (SELECT *, row_number() OVER w AS run_no, avg(duration_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mean_ms
      FROM h WINDOW w AS (PARTITION BY app_name ORDER BY start_ms, app_id))
SELECT app_id, app_name, run_no, start_ms, duration_ms, earlier_mean_ms, duration_ms / nullif(earlier_mean_ms, 0) AS slowdown FROM m
"""


def config_changes(lines: DataFrame) -> DataFrame:
    """Settings that one run of an application has, lacks or sets otherwise than the run before it.

    `spark.app.id` differs in every run and is left out. Each run sends its
    settings to the next one, so runs are never joined with each other.
    """
    ev = good_events(lines, [APP_START, ENVIRONMENT]).where("app_id IS NOT NULL")
    place = [F.col("file_path"), F.col("line_no")]
    started = (F.col("ev.Event") == APP_START) & F.col("ev.`App Name`").isNotNull() & F.col("ev.Timestamp").isNotNull()
    settings = F.map_entries(F.col("ev.`Spark Properties`"))
    runs = ev.groupBy("app_id").agg(
        F.min(F.when(started, F.struct(*place, F.col("ev.`App Name`").alias("name"), F.col("ev.Timestamp").alias("ms")))).alias("start"),
        F.min(F.when(F.isnotnull(settings), F.struct(*place, F.array_sort(settings).alias("settings")))).alias("environment"),
    )
    runs = runs.where("start IS NOT NULL AND environment IS NOT NULL").select("app_id", "start.name", "start.ms", "environment.settings")
    order = Window.partitionBy("name").orderBy("ms", "app_id")
    ordered = runs.withColumns({"next": F.lead("app_id").over(order), "previous": F.lag("app_id").over(order)})
    one = ordered.where("previous IS NOT NULL").select("app_id", F.col("previous").alias("previous_app_id"), F.explode("settings").alias("s"), F.lit(True).alias("after"))
    two = ordered.where("next IS NOT NULL").select(F.col("next").alias("app_id"), F.col("app_id").alias("previous_app_id"), F.explode("settings").alias("s"), F.lit(False).alias("after"))
    both = one.unionByName(two).groupBy("app_id", "previous_app_id", F.col("s.key").alias("setting")).agg(
        F.max(F.when(~F.col("after"), F.col("s.value"))).alias("value_before"), F.max(F.when(F.col("after"), F.col("s.value"))).alias("value_after")
    )
    return both.where("setting <> 'spark.app.id' AND NOT value_before <=> value_after")


def event_log_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings that changed from one run of an application to the next."""
    return config_changes(log_lines(spark, data_dir))


EVENT_LOG_CONFIG_CHANGES_SQL = f"""
WITH e AS (SELECT *, j->>'$.Event' AS event FROM ({_D_EVENTS})),
a AS (SELECT app_id, arg_min(j->>'$."App Name"', (file_path, line_no)) AS name, arg_min((j->>'$.Timestamp')::BIGINT, (file_path, line_no)) AS ms
      FROM e WHERE event = 'SparkListenerApplicationStart' AND j->>'$."App Name"' IS NOT NULL AND j->>'$.Timestamp' IS NOT NULL GROUP BY 1),
v AS (SELECT app_id, arg_min(j->'$."Spark Properties"', (file_path, line_no)) AS p
      FROM e WHERE event = 'SparkListenerEnvironmentUpdate' AND json_type(j->'$."Spark Properties"') = 'OBJECT' GROUP BY 1),
r AS (SELECT a.app_id, p, lag(a.app_id) OVER w AS previous, lag(p) OVER w AS q FROM a JOIN v USING (app_id) WINDOW w AS (PARTITION BY name ORDER BY ms, a.app_id)),
k AS (SELECT *, unnest(list_distinct(list_concat(json_keys(p), json_keys(q)))) AS setting FROM r WHERE previous IS NOT NULL)
SELECT app_id, previous AS previous_app_id, setting, json_extract_string(q, '$."' || setting || '"') AS value_before,
       json_extract_string(p, '$."' || setting || '"') AS value_after
FROM k WHERE setting <> 'spark.app.id'
  AND json_extract_string(q, '$."' || setting || '"') IS DISTINCT FROM json_extract_string(p, '$."' || setting || '"')
"""
