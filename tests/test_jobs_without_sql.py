"""Jobs whose result no SQL states exactly: checked by brute force, rank error or laws."""

import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from estuary.plans import event_logs, listings, products, registry, typed_rows
from estuary.plans.common import load
from estuary.schemas import REGISTRY_COLUMNS
from tests.support import duck, spark_rows

FOLDERS = ["sf0.01", "odd"]


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def within_rank(sorted_values, q, value, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trade_name_search_matches_python(spark, folder):
    d = data(folder)
    def key(r):
        return tuple("" if v is None else v for v in r)

    got = sorted((tuple(r) for r in registry.registry_trade_name_search(spark, d).collect()), key=key)

    def fold(s):
        bare = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] != "M")
        return " ".join(bare.casefold().split())

    con = duck(d)
    rows = con.execute("SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, Nome_Fantasia, UF, MUNICIPIO FROM establishments").fetchall()
    want = sorted((r for r in rows if r[3] is not None and "sao bentinho" in fold(r[3])), key=key)
    assert got == want and len(want) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_companies_within_five_percent(spark, folder):
    d = data(folder)
    got = {r["UF"]: r["companies_estimate"] for r in registry.registry_approx_distinct_companies_by_state(spark, d).collect()}
    exact = dict(duck(d).execute("SELECT UF, count(DISTINCT CNPJ_BASICO) FROM establishments GROUP BY UF").fetchall())
    assert set(got) == set(exact)
    for uf, n in exact.items():
        assert (got[uf] == 0) if n == 0 else abs(got[uf] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_error(spark, folder):
    d = data(folder)
    parsed = listings.with_prices(listings._top_category(listings.listings(spark, d))).where("parsed")
    groups = {}
    for r in parsed.select("top_category", F.col("price_low").cast("double")).collect():
        groups.setdefault(r[0], []).append(r[1])
    out = listings.listings_approx_price_quantiles(spark, d).collect()
    assert {r["top_category"] for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[r["top_category"]])
        assert r["n"] == len(vals)
        assert within_rank(vals, 0.5, r["p50"], 0.01) and within_rank(vals, 0.9, r["p90"], 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_b_quantiles_within_rank_error(spark, folder):
    d = data(folder)
    vals = sorted(
        v for (v,) in duck(d).execute("SELECT b FROM typed_rows WHERE b IS NOT NULL AND NOT isnan(b)").fetchall()
    )
    r = typed_rows.typed_rows_b_quantiles(spark, d).first()
    assert r["n"] == len(vals)
    for q, col in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
        assert within_rank(vals, q, r[col], 0.001)


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_time_percentiles_within_rank_error(spark, folder):
    d = data(folder)
    t = event_logs.task_ends(event_logs.log_lines(spark, d)).where(F.col("run_ms").isNotNull())
    groups = {}
    for r in t.select("app_id", "run_ms").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in event_logs.event_log_run_time_percentiles(spark, d).collect():
        vals = sorted(groups[r["app_id"]])
        assert r["n"] == len(vals)
        assert within_rank(vals, 0.5, r["p50"], 0.01) and within_rank(vals, 0.95, r["p95"], 0.01)


def test_late_arrivals_across_small_blocks(spark):
    d = data("odd")
    small = typed_rows.late_arrivals(typed_rows.typed_rows(spark, d), block=64)
    default = typed_rows.typed_rows_late_arrivals(spark, d)
    rows = sorted(tuple(r) for r in small.collect())
    assert rows == sorted(tuple(r) for r in default.collect())
    assert len(rows) > 0


def test_present_refuses_a_wrong_type(spark):
    from estuary.sources.files import bind_schema

    df = spark.createDataFrame([(1, "x", "c", None, None)], "a long, b string, c string, d date, e timestamp")
    with pytest.raises(TypeError):
        bind_schema(df, "a long, b double, c string, d date, e timestamp")


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_reviewed_is_ranked_and_deterministic(spark, folder):
    d = data(folder)
    a = [tuple(r) for r in listings.listings_top_reviewed(spark, d).orderBy("rank").collect()]
    assert [r[0] for r in a] == list(range(1, len(a) + 1)) and len(a) <= 10
    assert all(a[i][3] >= a[i + 1][3] for i in range(len(a) - 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_per_establishment_laws(spark, folder):
    d = data(folder)
    out = registry.registry_latest_per_establishment(spark, d)
    assert out.count() == out.select("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").distinct().count()
    # every output row is an input row
    assert out.select(*REGISTRY_COLUMNS).exceptAll(load(spark, d, "establishments")).count() == 0


def test_two_phase_load_resumes_from_every_state(spark):
    rows = load(spark, data("odd"), "listings")
    import datetime as dt

    as_of = dt.date(2024, 1, 2)
    results = []
    for state in ["absent", "phase_one", "widened", "complete"]:
        from estuary.operators import tables

        name = tables.free_table_name(spark, "raw.products")
        if state != "absent":
            products.create_products(rows, name)
        if state == "widened":
            tables.add_column(spark, name, "updated_at", "date")
        if state == "complete":
            products.append_unpriced(rows, name, as_of)
        out = products.two_phase_load(rows, name, as_of)
        results.append(sorted((tuple(r) for r in out.collect()), key=lambda r: tuple(str(v) for v in r)))
    assert all(r == results[0] for r in results)
    priced = [r for r in results[0] if r[3] is not None]
    assert all(r[8] is None for r in priced)
    assert all(r[8] == as_of for r in results[0] if r[3] is None)


def test_unpriced_preview_rows_come_from_table(spark):
    out = products.products_unpriced_preview(spark, data("sf0.01"))
    rows = out.collect()
    assert len(rows) <= 5 and all(r["price"] is None for r in rows)


def test_backfill_is_repeatable_and_refuses_wrong_type(spark):
    from estuary.operators import tables

    base = load(spark, data("odd"), "establishments")
    name = tables.free_table_name(spark, "raw.establishments")
    registry.store_registry(base, name)
    first = spark_rows(registry.backfill_status_date(spark, name))
    again = spark_rows(registry.backfill_status_date(spark, name))
    assert first == again and len(first) == base.count()
    other = tables.free_table_name(spark, "raw.establishments")
    registry.store_registry(base, other)
    tables.add_column(spark, other, "DATA_SITUACAO_CADASTRAL_TIPADA", "string")
    with pytest.raises(TypeError):
        registry.backfill_status_date(spark, other)


def test_upsert_replaces_matching_ids_and_inserts_new(spark):
    from estuary.operators import tables

    # Made-up registry rows: one id updated, one untouched, one new, one with an incomplete id.
    def row(b, o, status, date, name):
        values = dict.fromkeys(REGISTRY_COLUMNS)
        values.update(CNPJ_BASICO=b, CNPJ_ORDEM=o, CNPJ_DV="01", SITUACAO_CADASTRAL=status, DATA_SITUACAO_CADASTRAL=date, Nome_Fantasia=name)
        return tuple(values[c] for c in REGISTRY_COLUMNS)

    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    stored = spark.createDataFrame(
        [row("00000001", "0001", "02", "20200101", "A"), row("00000002", "0001", "02", "20200101", "B"), row(None, "0001", "02", None, "X")], schema
    )
    release = spark.createDataFrame(
        [row("00000001", "0001", "08", "20240101", "A2"), row("00000003", "0001", "02", "20240101", "C")], schema
    )
    name = tables.free_table_name(spark, "raw.establishments")
    registry.store_registry(stored, name)
    out = registry.upsert_release(spark, name, release)
    got = sorted((r["CNPJ_BASICO"] or "", r["Nome_Fantasia"]) for r in out.collect())
    assert got == [("", "X"), ("00000001", "A2"), ("00000002", "B"), ("00000003", "C")]


def test_partitioned_write_keeps_leading_zero_states(spark, tmp_path):
    # Made-up registry rows: only the state varies, one with a leading zero, one NULL.
    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    base = dict.fromkeys(REGISTRY_COLUMNS)
    rows = []
    for uf in ["SP", "SP", "01", None]:
        v = dict(base, UF=uf)
        rows.append(tuple(v[c] for c in REGISTRY_COLUMNS))
    df = spark.createDataFrame(rows, schema)
    out = sorted((r["UF"] or "", r["rows"]) for r in registry.partitioned_write_counts(df, str(tmp_path / "p")).collect())
    assert out == [("", 1), ("01", 1), ("SP", 2)]


def test_exact_dedup_keeps_negative_zero_and_nan_as_stored(spark):
    d = data("odd")
    src = typed_rows.typed_rows(spark, d).dropDuplicates(["a"])
    out = typed_rows.typed_rows_exact_dedup(spark, d)

    def as_text(df):
        return df.select("a", F.col("b").cast("string").alias("t"))

    assert out.count() == src.count()
    assert as_text(src).exceptAll(as_text(out)).count() == 0
    assert out.where(F.col("b").cast("string") == "-0.0").count() > 0


def test_municipality_state_conflicts_flag_codes_under_two_states(spark, tmp_path):
    # Made-up registry rows: municipality 0001 appears under SP and RS, 0002 only under MG.
    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    base = dict.fromkeys(REGISTRY_COLUMNS)
    rows = [dict(base, MUNICIPIO=m, UF=u) for m, u in [("0001", "SP"), ("0001", "SP"), ("0001", "RS"), ("0002", "MG"), (None, "SP")]]
    folder = tmp_path / "tables"
    spark.createDataFrame([tuple(r[c] for c in REGISTRY_COLUMNS) for r in rows], schema).write.parquet(str(folder / "establishments.parquet"))
    out = sorted(tuple(r) for r in registry.registry_municipality_state_conflicts(spark, str(folder)).collect())
    assert out == [("0001", "RS", 1, 2), ("0001", "SP", 2, 2)]
