"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.session import scratch_tables, stored


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most `max_rows` rows; beyond that Spark shuffles the join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def item_blocks(items: DataFrame, most: int = 16 << 20) -> Iterator[pd.DataFrame]:
    """The items (item_id, text) in blocks of about `most` bytes of text, each small enough to send to every task."""
    rows = items.where("text IS NOT NULL").select("item_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // most
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            yield pd.DataFrame(part, columns=["item_id", "text"], dtype=object)


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of the links (a, b): one row (node, component) per linked node.

    The component is its smallest node. Rounds of large-star and small-star
    steps, each a group minimum joined back to the links, halve the distance
    to it; a round that changes nothing ends them.
    """
    with scratch_tables(links.sparkSession) as store:
        edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
        seen = None
        for _ in range(max_rounds):
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
            large = store(large, "large-star")
            low = large.groupBy("u").agg(F.min("v").alias("m"))
            small_star = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            store.drop(edges)
            edges = store(small_star.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "small-star")
            store.drop(large)
            state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if state == seen:
                break
            seen = state
        else:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
        nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        return stored(nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()), "components")


def shared(spark: SparkSession, data) -> Broadcast:
    """Broadcast `data`, of a fixed size, for `kept`."""
    return spark.sparkContext.broadcast({"data": data})


def kept(sent: Broadcast, make: Callable):
    """What `make` builds from data sent by `shared`.

    A worker process keeps the value of a broadcast between tasks, and with it
    what was made there: a memory of frequent words outlives the task.
    """
    if "made" not in sent.value:
        sent.value["made"] = make(sent.value["data"])
    return sent.value["made"]
