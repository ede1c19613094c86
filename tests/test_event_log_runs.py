"""Concurrency, speculation, run history and settings on hand-written events, all made up for the tests."""

import json

import pytest

from estuary.plans import event_log_runs as runs


def lines(spark, events):
    rows = [(f"s3a://logs/eventlog_v2_{app}/events_1_{app}", i, json.dumps(e) if isinstance(e, dict) else e) for i, (app, e) in enumerate(events)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def end(launch, finish, index=0, task=0, copy=False, reason="Success", killed=False):
    info = {"Task ID": task, "Index": index, "Launch Time": launch, "Finish Time": finish, "Speculative": copy, "Killed": killed, "Failed": False}
    return {"Event": "SparkListenerTaskEnd", "Stage ID": 1, "Stage Attempt ID": 0, "Task Info": info, "Task End Reason": {"Reason": reason}}


def test_a_finish_and_a_launch_at_one_time_do_not_overlap(spark):
    events = [("a", end(0, 10)), ("a", end(10, 20)), ("a", end(5, 5)), ("a", end(30, None)), ("a", "{cut"), ("b", end(3, 3))]
    assert [tuple(r) for r in runs.task_concurrency(lines(spark, events)).collect()] == [("a", 1, 0, 20, 1.0)]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_levels_do_not_depend_on_the_length_of_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(runs, "BLOCK_MS", block)
    spans = [(0, 40), (3, 9), (9, 12), (8, 30), (50, 51), (60, 90), (61, 89), (62, 70), (63, 88)]
    level = [sum(a <= t < b for a, b in spans) for t in range(100)]
    got = runs.task_concurrency(lines(spark, [("a", end(*s)) for s in spans])).first()
    busy = sum(n > 0 for n in level)
    assert tuple(got) == ("a", max(level), level.index(max(level)), busy, pytest.approx(sum(level) / busy))


def test_outcome_of_competing_attempts(spark):
    events = [
        end(0, 100, 0, 1, killed=True, reason="TaskKilled"), end(40, 90, 0, 2, copy=True),  # the copy won and saved 50
        end(0, 50, 1, 3), end(20, 60, 1, 4, copy=True, killed=True, reason="TaskKilled"),  # the original won, 40 wasted
        end(0, 50, 2, 5, reason="ExceptionFailure"), end(10, 30, 2, 6, copy=True, reason="ExceptionFailure"),  # nobody won, 20 wasted
        end(0, 70, 3, 8), end(30, 70, 3, 7, copy=True),  # a tie goes to the smaller task id, here the copy, which saved nothing
        end(0, 9, 4, 9),  # no copy
    ]
    got = runs.speculation_outcome(lines(spark, [("a", e) for e in events])).collect()
    assert [tuple(r) for r in got] == [("a", 1, 0, 4, 2, 1, 1, 50, 60)]


def run(app, name, start, finish, settings=None):
    yield app, {"Event": "SparkListenerApplicationStart", "App Name": name, "Timestamp": start}
    if finish is not None:
        yield app, {"Event": "SparkListenerApplicationEnd", "Timestamp": finish}
    if settings is not None:
        yield app, {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": settings}


def test_runs_compare_with_the_mean_of_earlier_ones(spark):
    events = [*run("r3", "etl", 100, 160), *run("r1", "etl", 5, 15), *run("r2", "etl", 100, 130), *run("r0", "etl", 1, None), *run("x", "other", 0, 0)]
    got = {r["app_id"]: tuple(r)[2:] for r in runs.run_history(lines(spark, events)).collect()}
    assert got == {"r1": (1, 5, 10, None, None), "r2": (2, 100, 30, 10.0, 3.0), "r3": (3, 100, 60, 20.0, 3.0), "x": (1, 0, 0, None, None)}


def test_changed_settings(spark):
    one, two = {"spark.app.id": "r1", "a": "1", "b": "2", "c": ""}, {"spark.app.id": "r2", "a": "1", "b": "3", "d": "4"}
    events = [*run("r2", "etl", 9, None, two), *run("r1", "etl", 5, None, one), *run("r3", "etl", 12, None, two), *run("r0", "etl", 7, None)]
    got = sorted(tuple(r) for r in runs.config_changes(lines(spark, events)).collect())
    assert got == [("r2", "r1", "b", "2", "3"), ("r2", "r1", "c", "", None), ("r2", "r1", "d", None, "4")]
