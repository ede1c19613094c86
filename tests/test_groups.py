"""Connected groups: long chains, a shared hub, and made-up companies with e-mail addresses."""

import random

import pytest
from pyspark.sql import functions as F

from estuary.operators.groups import connected, join_to_one
from estuary.plans.registry_contacts import contact_groups

SCHEMA = "CNPJ_BASICO string, CORREIO_ELETRONICO string"


def parts(rows):
    """The node sets of the components."""
    found = {}
    for r in rows:
        found.setdefault(r["component"], set()).add(r["node"])
    return sorted(map(sorted, found.values()))


def test_components_of_random_links_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(7, 7), (None, 3)]
    root = {n: n for link in links for n in link if n is not None and link[0] != link[1] and None not in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a in root and b in root and a != b:
            root[find(a)] = find(b)
    expected = {}
    for n in root:
        expected.setdefault(find(n), set()).add(n)
    assert parts(connected(spark.createDataFrame(links, "a int, b int")).collect()) == sorted(map(sorted, expected.values()))
    assert connected(spark.createDataFrame([], "a int, b int")).count() == 0


def test_a_chain_of_a_thousand_companies_is_one_group(spark):
    rows = [(f"{i:04d}", f"m{i + d}@x") for i in range(1000) for d in (0, 1)]
    out = contact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1000 and {(r["group_id"], r["companies"]) for r in out} == {("0000", 1000)}


def test_addresses_compare_without_spaces_and_ascii_case(spark):
    rows = [("2", " Ann@X.com"), ("1", "ann@x.COM "), ("1", "ann@x.COM "), ("3", "\tann@x.com"), ("4", "É@x"), ("5", "é@x"), ("6", "no address"),
            ("7", "no address"), (None, "ann@x.com"), ("8", None), ("9", "only@x"), ("10", "@"), ("11", " @")]
    out = contact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, out)) == [("1", "1", 2), ("10", "10", 2), ("11", "10", 2), ("2", "1", 2)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_frequent_key_is_dealt_over_tasks(spark, how):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), F.col("id").alias("x"))
    one = rows.where("key <> 1").groupBy("key").agg(F.max("x").alias("last"))
    joined = join_to_one(rows, one, "key", rows.groupBy("key").agg(F.count("*").alias("n")), 20_000, how)
    assert joined.count() == (20_000 if how == "left" else 19_999)
    assert joined.where("key = -1 AND last = 19998").count() == 6667
    # The plan deals rows by key and part, so the third of all rows with one key goes to many tasks.
    plain = joined.hint("shuffle_merge")._jdf.queryExecution().analyzed().toString()
    assert "_part" in plain
