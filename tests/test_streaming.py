"""Landing-folder streams: exactly-once ingest across restarts, counts equal to batch."""

import json

from pyspark.sql import functions as F

from estuary.operators import tables
from estuary.schemas import REGISTRY_COLUMNS
from estuary.sources.files import write_delimited
from estuary.streaming import counts, ingest


def registry_rows(spark, n, uf):
    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    base = dict.fromkeys(REGISTRY_COLUMNS)
    rows = []
    for i in range(n):
        # Made-up registry lines, one with the separator inside a value.
        v = dict(base, CNPJ_BASICO=None if i == 0 else f"{i:08d}", UF=uf, COMPLEMENTO="SALA 1; FUNDOS" if i == 1 else None)
        rows.append(tuple(v[c] for c in REGISTRY_COLUMNS))
    return spark.createDataFrame(rows, schema)


def test_registry_ingest_restarts_without_repeats(spark, tmp_path):
    landing, table_path, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    name = tables.free_table_name(spark, "raw.stream_in")
    write_delimited(registry_rows(spark, 5, "SP"), landing, sep=";", mode="append")
    ingest.ingest_registry_files(spark, landing, table=name, table_path=table_path, checkpoint=ck)
    ingest.ingest_registry_files(spark, landing, table=name, table_path=table_path, checkpoint=ck)
    write_delimited(registry_rows(spark, 3, "RS"), landing, sep=";", mode="append")
    out = ingest.ingest_registry_files(spark, landing, table=name, table_path=table_path, checkpoint=ck)
    assert out.count() == 8
    assert out.where(F.col("COMPLEMENTO") == "SALA 1; FUNDOS").count() == 2


def test_state_counts_stream_equals_batch(spark, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    write_delimited(registry_rows(spark, 5, "SP"), landing, sep=";", mode="append")
    counts.registry_state_counts_stream(spark, landing, sink=sink, checkpoint=ck)
    write_delimited(registry_rows(spark, 4, "SP").union(registry_rows(spark, 2, None)), landing, sep=";", mode="append")
    counts.registry_state_counts_stream(spark, landing, sink=sink, checkpoint=ck)
    out = counts.registry_state_counts_stream(spark, landing, sink=sink, checkpoint=ck)
    got = sorted((r["UF"] or "", r["rows"], r["cnpj_count"]) for r in out.collect())
    assert got == [("", 2, 1), ("SP", 9, 7)]


def test_event_log_stage_counts_stream(spark, tmp_path):
    def end(stage, task, run):
        # Made-up task-end event.
        return json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0,
                           "Task Info": {"Task ID": task, "Failed": False}, "Task Metrics": {"Executor Run Time": run}})

    root = tmp_path / "logs"
    for app, lines in [("app-1", [end(0, 1, 10), end(0, 2, 5)]), ("app-2", [end(3, 1, 1), "{cut"])]:
        d = root / f"eventlog_v2_{app}"
        d.mkdir(parents=True)
        (d / f"events_1_{app}").write_text("\n".join(lines) + "\n")
        out = counts.event_log_stage_counts_stream(spark, str(root), sink=str(tmp_path / "sink"), checkpoint=str(tmp_path / "ck"))
    got = sorted((r["app_id"], r["stage_id"], r["tasks"], r["total_run_ms"]) for r in out.collect())
    assert got == [("app-1", 0, 2, 15), ("app-2", 3, 1, 1)]


def test_totals_of_a_stopped_batch_are_not_read(spark, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    write_delimited(registry_rows(spark, 3, "SP").union(registry_rows(spark, 2, "RS")), landing, sep=";", mode="append")
    out = counts.registry_state_counts_stream(spark, landing, sink=sink, checkpoint=ck)
    # Totals without the mark that they are complete, as a stop in the middle of a batch leaves them.
    spark.createDataFrame([("SP", 99, 99)], out.schema).write.parquet(f"{sink}/totals/1")
    assert sorted((r["UF"], r["rows"]) for r in counts.current_totals(spark, sink, out.schema).collect()) == [("RS", 2), ("SP", 3)]
    write_delimited(registry_rows(spark, 4, "RS"), landing, sep=";", mode="append")
    out = counts.registry_state_counts_stream(spark, landing, sink=sink, checkpoint=ck)
    assert sorted((r["UF"], r["rows"]) for r in out.collect()) == [("RS", 6), ("SP", 3)]


def test_running_counts_of_an_empty_landing_folder_are_empty(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    out = counts.registry_state_counts_stream(spark, str(tmp_path / "landing"), sink=str(tmp_path / "sink"), checkpoint=str(tmp_path / "ck"))
    assert out.columns == ["UF", "rows", "cnpj_count"] and out.count() == 0
