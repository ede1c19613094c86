"""Approximate nearest neighbours by inner product, on a neighbour graph built by NN-descent.

The graph starts from comparisons inside small blocks of vectors that random
planes put together. Rounds of joins then compare the neighbours of each
vector with one another, as neighbours of a neighbour are likely neighbours,
until few change. A query walks the graph greedily: it expands the nearest
vectors found so far until no unexpanded one is near enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from estuary.llm.common import stored

#: Neighbours of a vector in the graph, and the share of them that may still change when it is done.
DEGREE, SETTLED = 20, 0.001
#: Orders of a table of one block for the first graph, and vectors compared at once in them.
ORDERS, BLOCK = 8, 2048
#: Nearest vectors a query keeps, and those it expands in a round.
BEAM, EXPANDED = 250, 60


def _matrix(vectors) -> np.ndarray:
    """Packed vectors, all of one length, as rows."""
    return np.frombuffer(b"".join(vectors), np.float32).reshape(len(vectors), -1)


@F.pandas_udf(DoubleType())
def _product(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(np.einsum("ij,ij->i", _matrix(a), _matrix(b)).astype(float)) if len(a) else pd.Series([], dtype=float)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) without null, zero or non-finite vectors, all of the commonest length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """The k best (u, v, score) of each u, each v once."""
    best = Window.partitionBy("u").orderBy(F.desc("score"), "v")
    edges = edges.groupBy("u", "v").agg(F.max("score").alias("score"))
    return edges.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k).drop("r")


def _first_graph(packed: DataFrame, n: int) -> DataFrame:
    """Edges between vectors that stand in one block of a random order.

    Each doubling of the table adds a plane that can part two neighbours, and
    an order in which they can meet again.
    """
    bits = max(0, int(math.log2(max(1, n / BLOCK))))
    orders = ORDERS + bits

    @F.pandas_udf("array<struct<turn:int,cell:long,along:float>>")
    def places(vectors: pd.Series) -> pd.Series:
        x, out = _matrix(vectors), []
        for turn in range(orders):
            planes = np.random.default_rng(turn).normal(size=(x.shape[1], bits + 1)).astype(np.float32)
            side = x @ planes
            cell = ((side[:, :bits] > 0) * (1 << np.arange(bits, dtype=np.int64))).sum(1)
            out.append(list(zip(cell.tolist(), side[:, bits].tolist(), strict=True)))
        return pd.Series([[{"turn": t, "cell": c, "along": a} for t, (c, a) in enumerate(row)] for row in zip(*out, strict=True)])

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        x, node = _matrix(rows["vec"]), rows["node"].to_numpy()
        if len(x) > 1:
            score = x @ x.T
            np.fill_diagonal(score, -np.inf)
            k = min(DEGREE, len(x) - 1)
            near = np.argpartition(-score, k - 1, axis=1)[:, :k]
            yield pd.DataFrame(
                {"u": np.repeat(node, k), "v": node[near].reshape(-1), "score": np.take_along_axis(score, near, 1).reshape(-1).astype(float)}
            )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= 2 * BLOCK or len(held) > BLOCK and held["turn"].iloc[0] != held["turn"].iloc[-1]:
                turn = int((held["turn"] == held["turn"].iloc[0]).sum())
                cut = min(BLOCK, turn)
                yield from compare(held.iloc[:cut])
                held = held.iloc[cut:]
        while held is not None and len(held):
            cut = min(2 * BLOCK, int((held["turn"] == held["turn"].iloc[0]).sum()))
            yield from compare(held.iloc[:cut])
            held = held.iloc[cut:]

    rows = packed.select("node", "vec", F.explode(places("vec")).alias("p")).select("node", "vec", "p.*")
    order = ["turn", "cell", "along"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return _nearest(rows.mapInPandas(run, "u long, v long, score double"), DEGREE)


def _descend(graph: DataFrame, packed: DataFrame) -> DataFrame:
    """One round: the neighbours of each vector, in either direction, are compared with one another.

    Every pair nearer than the farthest neighbour so far is proposed, so a
    round that changes little has little left to find.
    """
    back = graph.select(F.col("v").alias("u"), F.col("u").alias("v"), "score")
    around = graph.unionByName(_nearest(back, DEGREE)).select("u", "v").distinct()
    bar = graph.groupBy("u").agg(F.min("score").alias("bar"), F.count("*").alias("n"))
    bar = bar.select(F.col("u").alias("v"), F.when(F.col("n") >= DEGREE, F.col("bar")).otherwise(-math.inf).alias("bar"))
    members = packed.select(F.col("node").alias("v"), "vec").join(bar, "v")
    local = around.join(members, "v").groupBy("u").agg(F.collect_list(F.struct("v", "bar", "vec")).alias("near"))
    local = local.select("near.v", "near.bar", "near.vec")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for v, bar, vec in zip(batch["v"], batch["bar"], batch["vec"], strict=True):
                if len(v) < 2:
                    continue
                x = _matrix(vec)
                score = x @ x.T
                np.fill_diagonal(score, -np.inf)
                a, b = np.nonzero(score > np.asarray(bar)[:, None] + 1e-6)
                out.append((v[a], v[b], score[a, b]))
            if out:
                u, v, score = (np.concatenate(c) for c in zip(*out, strict=True))
                yield pd.DataFrame({"u": u, "v": v, "score": score.astype(float)})

    return _nearest(graph.unionByName(local.mapInPandas(run, "u long, v long, score double")), DEGREE)


def build_graph(packed: DataFrame) -> DataFrame:
    """(u, v, score): DEGREE near neighbours v of each vector u in (node, vec)."""
    n = packed.count()
    graph, changed = stored(_first_graph(packed, n), "first-graph"), math.inf
    while changed > SETTLED * DEGREE * n:
        before, graph = graph, stored(_descend(graph, packed), "neighbour-graph")
        changed = graph.join(before, ["u", "v"], "left_anti").count()
    return graph


def walk(starts: DataFrame, graph: DataFrame, packed: DataFrame) -> DataFrame:
    """(q, node, score): up to BEAM nearest vectors of each query (q, vec), from the vector `q` on."""
    own = starts.select("q", F.col("q").alias("node"), _product("vec", "vec").alias("score"), F.lit(False).alias("done"))
    beam = stored(own, "beam")
    best = Window.partitionBy("q").orderBy(F.desc("score"), "node")
    edges = graph.select(F.col("u").alias("node"), "v")
    while not beam.where("NOT done").isEmpty():
        open_rows = beam.where("NOT done").withColumn("r", F.row_number().over(best)).where(F.col("r") <= EXPANDED).select("q", "node")
        reached = open_rows.join(edges, "node").select("q", F.col("v").alias("node")).distinct()
        reached = reached.join(beam.select("q", "node"), ["q", "node"], "left_anti")
        scored = reached.join(packed, "node").join(starts.select("q", F.col("vec").alias("own")), "q")
        scored = scored.select("q", "node", _product("vec", "own").alias("score"), F.lit(False).alias("done"))
        expanded = beam.join(open_rows.withColumn("now", F.lit(True)), ["q", "node"], "left")
        expanded = expanded.select("q", "node", "score", (F.col("done") | F.coalesce("now", F.lit(False))).alias("done"))
        both = expanded.unionByName(scored).withColumn("r", F.row_number().over(best)).where(F.col("r") <= BEAM)
        beam = stored(both.drop("r"), "beam")
    return beam.select("q", "node", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each vec_id in `queries`.

    Nearness is the inner product, in double precision on the given vectors;
    ties go to the smaller vec_id, and a row is not its own neighbour. Null,
    zero and non-finite vectors take no part. Equal vectors are one node of
    the graph, so a vector that fills a third of the table costs no more than
    any other; its smallest k + 1 ids stand for it, which is all that a
    ranking can use.
    """
    rows = stored(usable(vectors), "usable-vectors")
    # Divided by the largest component, which keeps every ranking, vectors of any scale fit in single precision.
    largest = rows.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0]
    packed_type = F.pandas_udf(lambda s: pd.Series([(np.asarray(x) / largest).astype(np.float32).tobytes() for x in s]), "binary")
    nodes = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("node")), "distinct-vectors")
    packed = stored(nodes.select("node", packed_type("embedding").alias("vec")), "packed-vectors")
    named = stored(rows.join(nodes, "embedding").select("vec_id", "node"), "vector-nodes")
    smallest = Window.partitionBy("node").orderBy("vec_id")
    members = named.distinct().withColumn("r", F.row_number().over(smallest)).where(F.col("r") <= k + 1).drop("r")

    asked = stored(queries.select("vec_id").distinct().join(named, "vec_id").select(F.col("vec_id").alias("query_id"), F.col("node").alias("q")).distinct(), "queries")
    starts = asked.select("q").distinct().join(packed.withColumnRenamed("node", "q"), "q")
    found = walk(starts, build_graph(packed), packed).select("q", "node")
    exact = found.join(nodes, "node").join(nodes.select(F.col("node").alias("q"), F.col("embedding").alias("own")), "q")
    product = F.aggregate(F.zip_with("embedding", "own", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    exact = exact.select("q", "node", product.alias("score")).join(members, "node")
    top = exact.withColumn("r", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "vec_id"))).where(F.col("r") <= k + 1)
    result = asked.join(top, "q").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
