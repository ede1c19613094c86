"""Table changes on the session catalog's Parquet tables."""

import pytest
from pyspark.sql import functions as F

from estuary.operators import tables


def fresh(spark, base):
    return tables.free_table_name(spark, base)


def test_create_fails_when_table_exists(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    name = fresh(spark, "t_create.items")
    tables.create_table(df, name, location=str(tmp_path / "g0"))
    with pytest.raises(tables.TableExistsError):
        tables.create_table(df, name, location=str(tmp_path / "g1"))
    assert spark.table(name).count() == 1


def test_append_with_wider_schema_keeps_old_rows(spark, tmp_path):
    name = fresh(spark, "t_append.items")
    tables.create_table(spark.createDataFrame([(1, "a")], "k int, v string"), name, location=str(tmp_path / "g0"))
    wider = spark.createDataFrame([(2, "b", "x")], "k int, v string, extra string")
    with pytest.raises(ValueError):
        tables.append(wider, name)
    tables.append(wider, name, evolve=True)
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert rows == [(1, "a", None), (2, "b", "x")]
    narrower = spark.createDataFrame([(3,)], "k int")
    tables.append(narrower, name)
    assert spark.table(name).where("k = 3").first()["v"] is None


def test_append_rejects_type_conflict(spark, tmp_path):
    name = fresh(spark, "t_conflict.items")
    tables.create_table(spark.createDataFrame([(1,)], "k int"), name, location=str(tmp_path / "g0"))
    with pytest.raises(TypeError):
        tables.append(spark.createDataFrame([("x",)], "k string"), name)
    assert spark.table(name).count() == 1


def test_add_column_and_update(spark, tmp_path):
    name = fresh(spark, "t_update.items")
    tables.create_table(spark.createDataFrame([(1, "20240101"), (2, "bad")], "k int, s string"), name, location=str(tmp_path / "g0"))
    assert tables.add_column(spark, name, "d", "date") is True
    assert tables.add_column(spark, name, "d", "date", if_missing=True) is False
    with pytest.raises(TypeError):
        tables.add_column(spark, name, "d", "string", if_missing=True)
    assert spark.table(name).where(F.col("d").isNotNull()).count() == 0
    tables.update(spark, name, {"d": F.try_to_date("s", "yyyyMMdd"), "k": F.col("k") + 10})
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert [r[0] for r in rows] == [11, 12]
    assert rows[0][2] is not None and rows[1][2] is None


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    name = fresh(spark, "t_fail.items")
    tables.create_table(spark.createDataFrame([(1, "0")], "k int, s string"), name, location=str(tmp_path / "g0"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    before = tables.table_location(spark, name)
    with pytest.raises(Exception):
        tables.update(spark, name, {"k": F.col("s").cast("int") / F.lit(0)})
    assert tables.table_location(spark, name) == before
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "0")]


def test_update_rejects_unknown_column(spark, tmp_path):
    name = fresh(spark, "t_unknown.items")
    tables.create_table(spark.createDataFrame([(1,)], "k int"), name, location=str(tmp_path / "g0"))
    with pytest.raises(ValueError):
        tables.update(spark, name, {"nope": F.lit(1)})


def test_table_schema_rows(spark, tmp_path):
    name = fresh(spark, "t_schema.items")
    tables.create_table(spark.createDataFrame([(1, "a")], "Key_Col long, v string"), name, location=str(tmp_path / "g0"))
    rows = [tuple(r) for r in tables.table_schema(spark, name).collect()]
    assert rows == [(1, "Key_Col", "bigint", True), (2, "v", "string", True)]


def test_table_properties_round_trip(spark, tmp_path):
    name = fresh(spark, "t_props.items")
    tables.create_table(spark.createDataFrame([(1,)], "k int"), name, location=str(tmp_path / "g0"))
    assert tables.get_property(spark, name, "estuary.mark") is None
    tables.set_property(spark, name, "estuary.mark", "it's 2024-01-01T00:00:00")
    assert tables.get_property(spark, name, "estuary.mark") == "it's 2024-01-01T00:00:00"


def test_sql_with_parameters_and_create_as_select(spark, tmp_path):
    from estuary.operators.sql import create_table_as_select, run_sql

    rows = spark.createDataFrame([("SP", "1"), ("RS", "2"), ("SP", None)], "UF string, id string")
    got = run_sql(spark, "SELECT count(id) AS n FROM {regs} WHERE UF = :state", views={"regs": rows}, args={"state": "SP"})
    assert got.first()["n"] == 1
    name = fresh(spark, "t_ctas.items")
    out = create_table_as_select(spark, "SELECT * FROM {regs} WHERE UF = :state", name, views={"regs": rows}, args={"state": "RS"}, location=str(tmp_path / "g0"))
    assert [tuple(r) for r in out.collect()] == [("RS", "2")]
    with pytest.raises(tables.TableExistsError):
        create_table_as_select(spark, "SELECT 1 AS x", name)


def test_raw_scan_reads_the_header_as_data(spark, tmp_path):
    from estuary.sources.files import read_delimited, write_delimited

    # Made-up listing rows with a quote, a comma and a line break inside values.
    df = spark.createDataFrame([("a1", 'say "hi", then\nleave'), ("a2", " spaced ")], "uniq_id string, description string")
    path = str(tmp_path / "csv")
    write_delimited(df.coalesce(1), path, header=True)
    raw = read_delimited(spark, path, multiLine="true", quote='"', escape='"')
    assert raw.columns == ["_c0", "_c1"] and raw.count() == 3
    headed = read_delimited(spark, path, header=True, multiLine="true", quote='"', escape='"')
    assert sorted(tuple(r) for r in headed.collect()) == [("a1", 'say "hi", then\nleave'), ("a2", " spaced ")]


def test_three_part_names_map_to_the_session_catalog(spark, tmp_path):
    name = "exploration.raw_t3.items"
    assert tables.resolve_name(spark, name) == "exploration__raw_t3.items"
    assert tables.resolve_name(spark, "spark_catalog.raw.items") == "spark_catalog.raw.items"
    assert tables.resolve_name(spark, "raw.items") == "raw.items"
    tables.create_table(spark.createDataFrame([(1,)], "k int"), name, location=str(tmp_path / "g0"))
    assert tables.table_exists(spark, name)
    tables.add_column(spark, name, "v", "string")
    tables.append(spark.createDataFrame([(2, "b")], "k int, v string"), name)
    assert spark.table(tables.resolve_name(spark, name)).count() == 2


def test_local_rows_bind_to_the_declared_schema(spark):
    import datetime as dt

    from estuary.schemas import TYPED_ROWS_DDL
    from estuary.sources.files import from_rows

    utc = dt.timezone.utc
    rows = [
        (7, float("nan"), "Grüße\t", dt.date(1999, 12, 31), dt.datetime(2024, 2, 29, 23, 59, 59, 123456, tzinfo=utc)),
        (-1, None, None, None, None),
    ]
    df = from_rows(spark, rows, TYPED_ROWS_DDL)
    assert df.schema.simpleString() == "struct<a:bigint,b:double,c:string,d:date,e:timestamp>"
    kept = df.where("a = 7").selectExpr("isnan(b)", "c", "d", "date_format(e, 'yyyy-MM-dd HH:mm:ss.SSSSSS')").first()
    assert tuple(kept) == (True, "Grüße\t", dt.date(1999, 12, 31), "2024-02-29 23:59:59.123456")
    assert tuple(df.where("a = -1").first())[1:] == (None,) * 4
    with pytest.raises(Exception):
        from_rows(spark, [(1, 2, "x", None, None)], TYPED_ROWS_DDL).collect()


def test_update_keeps_the_format_and_refuses_partitioned_tables(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    orc = tables.free_table_name(spark, "raw.orc_rows")
    tables.create_table(rows, orc, provider="orc")
    tables.update(spark, orc, {"v": F.upper("v")})
    assert sorted(tuple(r) for r in spark.table(orc).collect()) == [(1, "A"), (2, "B")]
    parts = tables.free_table_name(spark, "raw.part_rows")
    tables.create_table(rows, parts, partition_by=["v"])
    with pytest.raises(ValueError):
        tables.update(spark, parts, {"k": F.lit(0)})
    assert sorted(r["k"] for r in spark.table(parts).collect()) == [1, 2]


def test_failed_fill_leaves_the_columns_as_they_were(spark):
    name = tables.free_table_name(spark, "raw.fill_rows")
    tables.create_table(spark.createDataFrame([("x",)], "v string"), name)
    with pytest.raises(Exception):
        tables.fill_column(spark, name, "n", "int", F.raise_error(F.lit("stop")).cast("int"))
    assert spark.table(name).columns == ["v"]
    tables.fill_column(spark, name, "n", "int", F.length("v"))
    assert tuple(spark.table(name).first()) == ("x", 1)


def test_products_load_finishes_a_partial_second_phase(spark):
    import datetime as dt

    from estuary.plans import products
    from estuary.schemas import LISTING_COLUMNS

    rows = [tuple(str(i) if c != "price" or i < 2 else None for c in LISTING_COLUMNS) for i in range(6)]
    listings = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    listings.limit(1).createOrReplaceTempView("listings")  # the caller's own view
    name, day = tables.free_table_name(spark, "raw.partial_products"), dt.date(2024, 1, 2)
    products.create_products(listings, name)
    tables.append(products.complete_unpriced(listings, day).limit(1), name, evolve=True)
    done = products.two_phase_load(listings, name, day)
    assert sorted(r["uniq_id"] for r in done.collect()) == list("012345")
    assert spark.table("listings").count() == 1


def test_registry_jobs_lose_no_row_with_a_missing_key(spark, tmp_path):
    from estuary.plans import registry
    from estuary.schemas import REGISTRY_COLUMNS

    def rows(*values):
        data = [tuple({"CNPJ_BASICO": b, "CNPJ_ORDEM": "1", "CNPJ_DV": "2", "UF": uf}.get(c) for c in REGISTRY_COLUMNS) for b, uf in values]
        return spark.createDataFrame(data, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))

    counts = registry.partitioned_write_counts(rows(("1", ""), ("2", None), ("3", None), ("4", "SP")), str(tmp_path / "by-state"))
    assert {(r["UF"], r["rows"]) for r in counts.collect()} == {("", 1), (None, 2), ("SP", 1)}
    name = tables.free_table_name(spark, "raw.merge_rows")
    registry.store_registry(rows(("1", "SP"), (None, "RJ")), name)
    merged = registry.upsert_release(spark, name, rows(("1", "RS"), (None, "BA"), ("9", "SP")))
    assert sorted(r["UF"] for r in merged.collect()) == ["BA", "RJ", "RS", "SP"]
    taken = tables.free_table_name(spark, "raw.typed_rows")
    registry.create_typed_registry(rows(("1", "SP")), taken)
    with pytest.raises(tables.TableExistsError):
        registry.create_typed_registry(rows(("1", "SP")), taken)
