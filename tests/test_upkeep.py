"""Compaction, loads that are taken back, and releases that are published or refused."""

import pytest

from estuary.operators import tables, upkeep
from estuary.plans import registry
from estuary.schemas import REGISTRY_COLUMNS
from estuary.session import fresh_path
from tests.support import spark_rows


@pytest.fixture
def name(spark):
    """A table stored by several small appends, with a repeated row, a NULL and an empty text."""
    name = tables.free_table_name(spark, "raw.upkeep")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id int, text string")
    tables.create_table(first.coalesce(1), name, location=fresh_path(spark, "upkeep"))
    for i in range(3, 8):
        tables.append(spark.createDataFrame([(i, ""), (i, " é ")], "id int, text string").repartition(2), name)
    return name


def test_compaction_merges_small_files_and_keeps_every_row(spark, name):
    rows, files = spark_rows(spark.table(name)), upkeep.table_files(spark, name).count()
    assert upkeep.compact(spark, name) == (files, 1)
    assert spark_rows(spark.table(name)) == rows and upkeep.table_files(spark, name).count() == 1
    place = tables.table_location(spark, name)
    assert upkeep.compact(spark, name) == (1, 1) and tables.table_location(spark, name) == place


def test_compaction_never_leaves_more_files(spark, name):
    files = upkeep.table_files(spark, name)
    before, largest = files.count(), max(r["size"] for r in files.collect())
    rows = spark_rows(spark.table(name))
    _, after = upkeep.compact(spark, name, 2 * largest + 1)
    assert before / 3 <= after < before and spark_rows(spark.table(name)) == rows
    assert upkeep.compact(spark, name, 1) == (after, after)


def test_a_failed_rewrite_leaves_the_table_as_it_was(spark, name, monkeypatch):
    rows, place = spark_rows(spark.table(name)), tables.table_location(spark, name)
    monkeypatch.setattr(upkeep, "switch_if", lambda *_: "the disk is full")
    with pytest.raises(RuntimeError, match="disk is full"):
        upkeep.compact(spark, name)
    assert tables.table_location(spark, name) == place and spark_rows(spark.table(name)) == rows


def test_compaction_of_an_empty_table(spark):
    name = tables.free_table_name(spark, "raw.upkeep")
    tables.create_table(spark.range(0), name, location=fresh_path(spark, "upkeep"))
    assert upkeep.compact(spark, name) == (0, 0) and spark.table(name).count() == 0


def test_a_load_is_taken_back_once_and_alone(spark, name):
    rows = spark_rows(spark.table(name))
    again = spark.createDataFrame(spark.table(name).collect(), "id int, text string")
    first = upkeep.load_rows(again, name)
    second = upkeep.load_rows(spark.createDataFrame([(99, "later")], "id int, text string"), name)
    assert upkeep.undo_load(spark, name, first)
    assert spark_rows(spark.table(name).where("id < 99")) == rows and spark.table(name).where("id = 99").count() == 1
    assert not upkeep.undo_load(spark, name, first)
    with pytest.raises(ValueError, match="rewritten"):
        upkeep.undo_load(spark, name, second)
    third = upkeep.load_rows(again, name)
    assert upkeep.undo_load(spark, name, third) and spark.table(name).count() == len(rows) + 1
    with pytest.raises(ValueError, match="no load"):
        upkeep.undo_load(spark, name, "unknown")


def registry_rows(spark, n, incomplete=0):
    """Made-up registry rows, the first of them without a company id."""
    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    ids = [(None if i < incomplete else f"{i:08d}", "0001", "00") for i in range(n)]
    return spark.createDataFrame([(*i, *[""] * (len(REGISTRY_COLUMNS) - 3)) for i in ids], schema)


@pytest.mark.parametrize("rows, incomplete, reason", [(180, 1, None), (179, 0, "179 rows"), (300, 4, "incomplete id"), (0, 0, "0 rows")])
def test_a_release_is_published_whole_or_refused(spark, rows, incomplete, reason):
    name = tables.free_table_name(spark, "raw.upkeep")
    registry.store_registry(registry_rows(spark, 200), name)
    before, release = spark_rows(spark.table(name)), registry_rows(spark, rows, incomplete)
    found = registry.publish_release(spark, name, release)
    assert (found is None) == (reason is None) and (reason or "") in (found or "")
    assert spark_rows(spark.table(name)) == (before if reason else spark_rows(release))


def test_merging_a_release_again_changes_nothing(spark):
    name = tables.free_table_name(spark, "raw.upkeep")
    registry.store_registry(registry_rows(spark, 5, 2), name)
    release = registry_rows(spark, 7, 3)
    once = spark_rows(registry.upsert_release(spark, name, release))
    assert spark_rows(registry.upsert_release(spark, name, release)) == once
    assert spark.table(name).where("CNPJ_BASICO IS NULL").count() == 3
