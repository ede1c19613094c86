"""Status histories, release differences and survival on made-up registry rows."""

import datetime as dt

from estuary.plans import registry_versions as versions
from estuary.schemas import REGISTRY_COLUMNS


def rows(spark, *values):
    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    base = {**dict.fromkeys(REGISTRY_COLUMNS), "CNPJ_ORDEM": "0001", "CNPJ_DV": "00"}
    return spark.createDataFrame([tuple({**base, **v}[c] for c in REGISTRY_COLUMNS) for v in values], schema)


def version(company, date, status, start=None):
    return {"CNPJ_BASICO": company, "DATA_SITUACAO_CADASTRAL": date, "SITUACAO_CADASTRAL": status, "DATA_INICIO_ATIVIDADE": start}


def test_equal_successive_statuses_merge_and_leave_no_gap(spark):
    table = rows(spark, *[version("1", *v) for v in [
        ("20200301", "02"), ("20200101", None), ("20200201", None), ("20200401", "02"), ("20200401", "01"), ("20200401", "01"), ("20200501", None), ("20200230", "08"), ("0", "08")
    ]], version(None, "20200101", "02"), version("2", "20210101", None))
    got = [(r["CNPJ_BASICO"], r["status"], r["valid_from"], r["valid_to"]) for r in versions.status_history(table).orderBy("CNPJ_BASICO", "valid_from").collect()]
    day = lambda m: dt.date(2020, m, 1)
    assert got == [("1", None, day(1), day(3)), ("1", "02", day(3), day(5)), ("1", None, day(5), None), ("2", None, dt.date(2021, 1, 1), None)]


def test_changes_between_releases(spark):
    same, name = {"CNPJ_BASICO": "1", "UF": None}, "Nome_Fantasia"
    old = rows(spark, same, same, {"CNPJ_BASICO": "2", "UF": "SP"}, {"CNPJ_BASICO": "3", name: None}, {"CNPJ_BASICO": "5", "UF": "A", name: "x"}, {"CNPJ_BASICO": "5", "UF": "B", name: "y"}, {"UF": "SP"})
    new = rows(spark, same, {"CNPJ_BASICO": "4"}, {"CNPJ_BASICO": "3", name: "", "UF": "RJ"}, {"CNPJ_BASICO": "5", "UF": "A", name: "y"}, {"CNPJ_BASICO": "5", "UF": "B", name: "x"}, {"UF": "RJ"})
    got = {r["CNPJ_BASICO"]: tuple(r)[3:] for r in versions.release_changes(old, new).collect()}
    assert got == {"2": ("removed", 1, 0, []), "3": ("changed", 1, 1, [name, "UF"]), "4": ("inserted", 0, 1, []), "5": ("changed", 2, 2, [])}
    assert sorted((r["release"], r["UF"]) for r in versions.incomplete_rows(old, new).collect()) == [("newer", "RJ"), ("older", "SP")]


def test_survival_counts_whole_years(spark):
    table = rows(spark, version("1", "20220615", "08", "20200615"), version("2", "20220614", "08", "20200615"), version("3", "20200101", "02", "20200615"),
                 version("4", "20190101", "08", "20200101"), version("5", None, "08", "20200101"), version("6", None, None, None))
    got = sorted(tuple(r) for r in versions.survival_by_start_year(table, 2023).collect())
    assert [g[:4] for g in got] == [(2020, 1, 3, 3), (2020, 2, 3, 2), (2020, 3, 3, 1)] and got[1][4] == 2 / 3
