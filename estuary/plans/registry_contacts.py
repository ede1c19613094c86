"""Companies that belong together because they can be reached at the same address."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.operators.groups import connected, join_to_one
from estuary.plans.common import load


def contact_groups(df: DataFrame) -> DataFrame:
    """Companies that share an e-mail address, directly or through others: (CNPJ_BASICO, group_id, companies).

    Addresses are compared without surrounding spaces and the case of ASCII
    letters; a value without '@' is none. group_id is the least company id of
    the group, and companies its size. Companies and addresses are the nodes of
    one graph, so companies at one address are never paired with each other.
    """
    address = F.translate(F.trim("CORREIO_ELETRONICO"), string.ascii_uppercase, string.ascii_lowercase)
    links = df.select(F.concat(F.lit("c"), "CNPJ_BASICO").alias("a"), F.concat(F.lit("@"), address).alias("b"))
    nodes = connected(links.where("instr(substr(b, 2), '@') > 0"))
    members = nodes.where("startswith(node, 'c')").select(F.expr("substr(node, 2)").alias("CNPJ_BASICO"), "component")
    groups = members.groupBy("component").agg(F.min("CNPJ_BASICO").alias("group_id"), F.count("*").alias("companies"))
    counts = groups.select("component", F.col("companies").alias("n"))
    groups = groups.where("companies > 1")
    return join_to_one(members, groups, "component", counts, nodes.count()).select("CNPJ_BASICO", "group_id", "companies")


def registry_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of registry companies that share e-mail addresses."""
    return contact_groups(load(spark, data_dir, "establishments"))


REGISTRY_CONTACT_GROUPS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT CNPJ_BASICO AS c, translate(trim(CORREIO_ELETRONICO, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail
  FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND contains(CORREIO_ELETRONICO, '@')),
e AS (SELECT DISTINCT x.c AS a, y.c AS b FROM m x JOIN m y ON x.mail = y.mail),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a)
SELECT a AS CNPJ_BASICO, min(b) AS group_id, count(*) AS companies FROM reach GROUP BY a HAVING count(*) > 1
"""
