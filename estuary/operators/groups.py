"""Groups of connected things, and lookups in which one key may hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estuary.session import scratch_tables, stored

#: A key is spread over tasks if it holds more than one in so many rows; fewer keys than this can.
SHARES = 1000
#: Tasks over which such a key is spread.
SPREAD = 200


def join_to_one(rows: DataFrame, one: DataFrame, key: str, counts: DataFrame, total: int, how: str = "inner") -> DataFrame:
    """Join each row with the single row of `one` that has its `key`.

    `counts` says how often each key occurs among the `total` rows: (`key`, n).
    The rows of a frequent key are dealt over SPREAD tasks, and its row of
    `one` is sent to each of them. `how` is `inner` or `left`.
    """
    often = F.broadcast(counts.where(F.col("n") > total / SHARES).select(key, F.lit(True).alias("_often")))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")
    dealt = rows.join(often, key, "left").withColumn("_part", F.when(F.col("_often"), part).otherwise(0)).drop("_often")
    parts = F.when(F.col("_often"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    copies = one.join(often, key, "left").withColumn("_part", F.explode(parts)).drop("_often")
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def connected(links: DataFrame) -> DataFrame:
    """Which nodes the links (a, b) connect, however long the chain: (node, component), equal components for connected nodes.

    In each round every node moves to the lowest of its neighbours and itself,
    and the links move with it, until none is left. Nodes are ranked by hash,
    which makes the moves long: a chain shrinks to about half in each round.
    The moves are then followed from the last round back to the first. Nodes
    without links don't appear; null nodes are ignored.
    """
    ranked = {c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id")) for c in "ab"}
    with scratch_tables(links.sparkSession) as store:
        edges = links.where("a <> b").select(F.least(*ranked.values()).alias("a"), F.greatest(*ranked.values()).alias("b"))
        edges, rounds = store(edges.distinct(), "links"), []
        while total := 2 * edges.count():
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            moves = both.groupBy("a").agg(F.min("b").alias("b"), F.count("*").alias("n"))
            moves = store(moves.select(F.col("a").alias("node"), F.least("a", "b").alias("to"), "n"), "moves")
            rounds.append(moves)
            moved = edges
            for side in "ab":
                moved = moved.withColumnRenamed(side, "node")
                moved = join_to_one(moved, moves.select("node", "to"), "node", moves, total).drop("node").withColumnRenamed("to", side)
            moved = moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            last, edges = edges, store(moved.distinct(), "links")
            store.drop(last)
        labels = None
        for moves in reversed(rounds):
            step = moves.select("node", "to")
            if labels is not None:
                ends = labels.select(F.col("node").alias("to"), F.col("to").alias("end"))
                step = join_to_one(step, ends, "to", moves.groupBy("to").agg(F.count("*").alias("n")), moves.count(), "left")
                step = step.select("node", F.coalesce("end", "to").alias("to"))
            labels = store(step, "components")
        if labels is None:
            labels = edges.select(F.col("a").alias("node"), F.col("b").alias("to"))
        return stored(labels.select(F.col("node.id").alias("node"), F.col("to.id").alias("component")), "components")
