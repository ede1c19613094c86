"""Event-log files on disk: line numbering across splits, incremental task table, stage graphs."""

import json

from pyspark.sql import functions as F

from estuary.operators import tables
from estuary.plans import event_logs
from estuary.sources.event_logs import read_log_files


def task_end(stage, task, run, failed=False):
    # Made-up task-end event in the logged field layout.
    return json.dumps(
        {
            "Event": "SparkListenerTaskEnd",
            "Stage ID": stage,
            "Stage Attempt ID": 0,
            "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
            "Task Info": {"Task ID": task, "Attempt": 0, "Executor ID": "1", "Failed": failed, "Killed": False},
            "Task Metrics": {"Executor Run Time": run},
        }
    )


def write_log(folder, app, lines, name=None):
    d = folder / f"eventlog_v2_{app}"
    d.mkdir(parents=True, exist_ok=True)
    (d / (name or f"events_1_{app}")).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_line_numbers_are_exact_across_many_splits(spark, tmp_path):
    lines = [json.dumps({"Event": "X", "n": i, "pad": "p" * (i % 50)}) for i in range(1, 3001)]
    write_log(tmp_path, "app-1", lines)
    write_log(tmp_path, "app-2", lines[:10])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_log_files(spark, str(tmp_path))
        rows = df.select("file_path", "line_no", F.get_json_object("line", "$.n").cast("long").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3010
    assert all(r["line_no"] == r["n"] for r in rows)


def test_task_table_adds_only_new_lines(spark, tmp_path):
    logs = tmp_path / "logs"
    name = tables.free_table_name(spark, "history.task_ends")
    write_log(logs, "app-1", [task_end(0, 1, 10), '{"Event":"Other"}', task_end(0, 2, 20)])
    event_logs.update_task_table(spark, str(logs), name)
    assert spark.table(name).count() == 2
    # The file grows, a cut-off line appears, and a second app lands.
    write_log(logs, "app-1", [task_end(0, 1, 10), '{"Event":"Other"}', task_end(0, 2, 20), task_end(1, 3, 30), '{"Event":"SparkL'])
    write_log(logs, "app-2", [task_end(0, 1, 5, failed=True)])
    event_logs.update_task_table(spark, str(logs), name)
    event_logs.update_task_table(spark, str(logs), name)
    out = spark.table(name)
    rows = sorted((r["app_id"], r["line_no"], r["task_id"], r["run_ms"], r["failed"]) for r in out.collect())
    assert rows == [("app-1", 1, 1, 10, False), ("app-1", 3, 2, 20, False), ("app-1", 4, 3, 30, False), ("app-2", 1, 1, 5, True)]


def test_stage_stats_from_log_folders(spark, tmp_path):
    write_log(tmp_path, "app-1", [task_end(0, 1, 10), task_end(0, 2, 20, failed=True), "not json"])
    write_log(tmp_path, "app-1", [task_end(0, 3, 5)], name="events_2_app-1")
    out = event_logs.stage_stats_from_logs(spark, str(tmp_path)).collect()
    assert [(r["app_id"], r["tasks"], r["failed_tasks"], r["total_run_ms"], r["max_run_ms"]) for r in out] == [("app-1", 3, 1, 35, 20)]


def test_critical_path_on_a_known_graph(spark):
    # Made-up job graph: 0 -> {1, 2} -> 3, plus stage 4 that never completed,
    # and job 1 whose stage names a parent outside the job.
    def stage_done(sid, sub, comp, parents):
        info = {"Stage ID": sid, "Stage Attempt ID": 0, "Parent IDs": parents, "Submission Time": sub, "Completion Time": comp}
        return json.dumps({"Event": "SparkListenerStageCompleted", "Stage Info": info})

    events = [
        json.dumps({"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0, 1, 2, 3, 4]}),
        json.dumps({"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [5]}),
        stage_done(0, 0, 10, []),
        stage_done(1, 10, 15, [0]),
        stage_done(2, 10, 30, [0]),
        stage_done(3, 30, 31, [1, 2]),
        json.dumps({"Event": "SparkListenerStageSubmitted", "Stage Info": {"Stage ID": 4, "Parent IDs": [3]}}),
        stage_done(5, 0, 7, [2]),
    ]
    lines = spark.createDataFrame(
        [("s3a://h/eventlog_v2_app-9/events_1_app-9", i + 1, e) for i, e in enumerate(events)], "file_path string, line_no long, line string"
    )
    out = sorted((r["job_id"], r["critical_path_ms"]) for r in event_logs.stage_critical_path(lines).collect())
    assert out == [(0, 31), (1, 7)]


def test_task_table_takes_late_files_and_finishes_a_partial_append(spark, tmp_path):
    import os

    from estuary.operators import tables

    # Made-up task ends.
    def land(app, ends):
        folder = tmp_path / f"eventlog_v2_{app}"
        folder.mkdir(exist_ok=True)
        (folder / f"events_1_{app}").write_text("\n".join(ends) + "\n")
        return folder / f"events_1_{app}"

    name = tables.free_table_name(spark, "logs.tasks")
    first = land("app-1", [task_end(0, 1, 10), task_end(0, 2, 20)])
    assert event_logs.update_task_table(spark, str(tmp_path), name).count() == 2
    late = land("app-2", [task_end(0, 1, 5)])
    os.utime(late, (1, 1))
    assert event_logs.update_task_table(spark, str(tmp_path), name).count() == 3
    # Only the last of two new lines was stored before a stop.
    land("app-1", [task_end(0, i, 10 * i) for i in (1, 2, 3, 4)])
    rows = event_logs.task_rows(read_log_files(spark, str(first)))
    tables.append(rows.where("line_no = 4"), name)
    assert event_logs.update_task_table(spark, str(tmp_path), name).count() == 5
    assert event_logs.update_task_table(spark, str(tmp_path), name).count() == 5


def log_table(spark, folder, events):
    rows = [("s3a://h/eventlog_v2_app-9/events_1_app-9", i + 1, json.dumps(e)) for i, e in enumerate(events)]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(f"{folder}/event_log_lines.parquet")
    return str(folder)


def test_executor_loss_reads_both_spellings_of_the_key(spark, tmp_path):
    lost = [{"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Stage Attempt ID": 0, "Task Info": {"Task ID": i},
             "Task End Reason": {"Reason": "ExecutorLostFailure", key: str(i)}} for i, key in enumerate(["Executor ID", "Executor Id"])]
    got = event_logs.event_log_executor_loss(spark, log_table(spark, tmp_path, lost)).first()
    assert (got["lost_task_ends"], got["lost_executors"]) == (2, 2)


def test_stage_skew_takes_the_lower_median(spark, tmp_path):
    ends = [json.loads(task_end(s, i, ms)) for s, times in ((0, [5, 1, 9, 3]), (1, [7]), (2, [4, 4, 4, 8, 2])) for i, ms in enumerate(times)]
    got = event_logs.event_log_stage_skew(spark, log_table(spark, tmp_path, ends)).collect()
    assert {r["stage_id"]: (r["n"], r["median_run_ms"], r["max_run_ms"]) for r in got} == {0: (4, 3, 9), 1: (1, 7, 7), 2: (5, 4, 8)}


def test_zstd_compressed_logs_read_like_plain_ones(spark, tmp_path):
    import zstandard

    # Made-up task ends, compressed as Spark's event logging writes them by default.
    d = tmp_path / "eventlog_v2_app-7"
    d.mkdir()
    text = "\n".join([task_end(0, 1, 10), task_end(0, 2, 20, failed=True), task_end(1, 3, 5)]) + "\n"
    (d / "events_1_app-7.zstd").write_bytes(zstandard.ZstdCompressor().compress(text.encode()))
    lines = read_log_files(spark, str(tmp_path)).collect()
    assert [r["line_no"] for r in sorted(lines, key=lambda r: r["line_no"])] == [1, 2, 3]
    out = sorted((r["stage_id"], r["tasks"], r["failed_tasks"], r["total_run_ms"]) for r in event_logs.stage_stats_from_logs(spark, str(tmp_path)).collect())
    assert out == [(0, 2, 1, 30), (1, 1, 0, 5)]
