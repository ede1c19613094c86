"""Near-duplicate documents: an exact Jaccard join of their word n-grams.

Two sets that agree enough share a key, in one of two ways. A small set
enumerates its subsets of the size that any partner must share. For a large
set there are too many subsets, so it enters the inverted lists of some of its
n-grams, chosen by one order for all sets: so many that a partner must stand in
several of the same lists. The boundary is where subsets would outnumber list
entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import components, documents, stored
from estuary.session import ScratchTables, scratch_tables
from estuary.llm.words import WordHasher, constants, mix, sequences

#: Words in an n-gram, and the Jaccard similarity in percent from which documents are linked.
WORDS, PERCENT = 4, 85
#: The same for dropping near copies, which also catches looser ones.
DROP_WORDS, DROP_PERCENT = 5, 80
#: N-grams found in so many documents of a batch, and so many in all, are put last when lists are chosen.
OFTEN_IN_BATCH, OFTEN = 4, 30
#: Of these the most frequent go to every task. The choice of lists decides the work, never the result.
MOST_COMMON = 400_000


def missing(size: int, percent: int = PERCENT) -> int:
    """N-grams of a set of `size` that a linked partner may lack."""
    return size - -(-percent * size // 100)


def lists_shared(size: int, percent: int = PERCENT) -> int:
    """Inverted lists that a set of `size` must have in common with a linked one that is no smaller."""
    return 1 + missing(size, percent) // 2


def boundary(percent: int = PERCENT) -> int:
    """The largest size whose subsets with at most one n-gram left out suffice.

    One size further two may be missing, and the subsets, which grow with the
    square of the size, outnumber the entries in inverted lists.
    """
    size = 1
    while missing(size + 1, percent) <= 1:
        size += 1
    return size


def ngram_sets(texts: list[str | None], hasher: WordHasher, n: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each text; a shorter text is one n-gram, one without words is empty."""
    short = constants(n, 77)
    for _, words, bounds in hasher.chunks(texts):
        grams = sequences(words, n)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            elif b > a:
                yield mix((words[a:b] * short[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def _names(grams: np.ndarray) -> tuple[int, int]:
    """Two hashes of a set."""
    return grams.sum().astype(np.int64), mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum().astype(np.int64)


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """A row per document (doc_id, size, node, check), and rows (node, often) for n-grams frequent in a batch."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            sets = list(ngram_sets(batch["text"].tolist(), hasher, n))
            node, check = zip(*map(_names, sets), strict=True) if sets else ((), ())
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].array, "size": [len(s) for s in sets], "node": node, "check": check, "often": 0}
            )
            grams = np.concatenate([*sets, np.zeros(0, np.uint64)])
            del sets
            grams.sort()
            apart = OFTEN_IN_BATCH - 1
            many = np.unique(grams[apart:][grams[apart:] == grams[: max(0, len(grams) - apart)]])
            often = np.searchsorted(grams, many, "right") - np.searchsorted(grams, many)
            none = pd.array([None] * len(many), dtype=batch["doc_id"].dtype if kind == "string" else "Int64")
            yield pd.DataFrame({"doc_id": none, "size": -1, "node": many.astype(np.int64), "check": 0, "often": often})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, size long, node long, check long, often long")


def _keys(docs: DataFrame, common: pd.DataFrame, n: int, percent: int) -> DataFrame:
    """(key, subset, node): the keys of each set; copies within a task give theirs once."""
    order = common.assign(gram=common["gram"].to_numpy().astype(np.uint64)).sort_values("gram")
    sent = docs.sparkSession.sparkContext.broadcast((order["gram"].to_numpy(), order["often"].to_numpy()))
    limit = boundary(percent)
    least = -(-percent * (limit + 1) // 100)

    def keys(grams: np.ndarray, common: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, int]:
        size, found = len(grams), []
        if size <= limit:
            whole = grams.sum(keepdims=True)
            found += [mix(whole), mix(whole - grams)] if size > 1 else [mix(whole)]
        subsets = sum(map(len, found))
        if size >= least:
            at = np.minimum(np.searchsorted(common, grams), len(common) - 1) if len(common) else None
            rank = np.where(common[at] == grams, often[at], 0) if len(common) else np.zeros(size, int)
            found.append(grams[np.argsort(rank, kind="stable")[: missing(size, percent) + lists_shared(size, percent)]])
        return np.concatenate(found), subsets

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen = WordHasher(lower=True), set()
        for batch in batches:
            out = []
            for grams in ngram_sets(batch["text"].tolist(), hasher, n):
                if len(grams) and (name := _names(grams)[0]) not in seen:
                    seen.add(name)
                    found, subsets = keys(grams, *sent.value)
                    out.append((found, np.arange(len(found)) < subsets, name))
            if out:
                found, subset, names = zip(*out, strict=True)
                each = list(map(len, found))
                yield pd.DataFrame(
                    {
                        "key": np.concatenate(found).astype(np.int64),
                        "subset": np.concatenate(subset),
                        "node": np.repeat(names, each),
                    }
                )

    return docs.select("text").mapInPandas(run, "key long, subset boolean, node long")


def _shared_keys(entries: DataFrame) -> DataFrame:
    """The entries whose key another node has as well, each once; keys that only one node has are never stored."""
    same = Window.partitionBy("key")
    ends = entries.withColumns({"head": F.min("node").over(same), "tail": F.max("node").over(same)})
    return ends.where("head <> tail").select("key", "subset", "node").distinct()


def _needed(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, needed): the lists that each node has in common with any linked one, at least."""
    smallest = F.ceil(percent * F.col("size") / 100)
    return nodes.select("node", (1 + F.floor(F.floor((100 - percent) * smallest / 100) / 2)).alias("needed"))


def _linkable(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The entries of nodes that share as many lists as any partner needs; the others have none.

    A node that stays keeps all its lists, so linked nodes have as many in
    common as before. Subsets always stay, as one in common can be enough.
    """
    counted = shared.withColumn("lists", F.count("*").over(Window.partitionBy("node", "subset")))
    counted = counted.join(_needed(nodes, percent), "node")
    return counted.where(F.col("subset") | (F.col("lists") >= F.col("needed"))).select("key", "subset", "node")


def _shortest_lists(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The entries by which each node can find all its partners.

    All but as many of its lists as a partner needs, the shortest first, are
    enough, and one more: the shortest list that two linked nodes share is then
    left to both. So the long list of a passage that many texts hold is given up
    by texts that share more than it. Linked nodes may have only that one list
    in common afterwards, so nothing that counts lists may follow.
    """
    own = Window.partitionBy("node", "subset")
    ranked = shared.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    ranked = ranked.withColumns({"lists": F.count("*").over(own), "place": F.row_number().over(own.orderBy("n", "key"))})
    ranked = ranked.join(_needed(nodes, percent), "node")
    return ranked.where(F.col("subset") | (F.col("place") <= F.col("lists") - F.col("needed") + 1)).select("key", "subset", "node")


def _with_heads(shared: DataFrame) -> DataFrame:
    """Adds `head`, the node of each key whose keys are the most common ones.

    Copies that were each changed in other places agree less with one another
    than with their original, and the original's n-grams are the ones that
    most of them kept.
    """
    weight = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("node").agg(F.sum("n").alias("weight"))
    heads = shared.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("head"))
    return shared.join(heads.select("key", F.col("head.node").alias("head")), "key")


def _prefixes(node: np.ndarray, head: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The differences of a set from its head by which it asks for partners, and by which it offers itself.

    Let a set A be too far from the head H for a link. A set B that is linked
    with A differs from H in much the same n-grams as A: the smallest possible
    overlap of their differences follows from |A + B - 2AB|, which a link
    bounds by (100 - percent) / (100 + percent) of the sum of both sizes. In
    one order for all sets of a family, the first of A's and of B's
    differences then have one in common, however many others follow. N-grams
    that the head lacks come first, as few sets share them.
    """
    more, fewer = np.setdiff1d(node, head, assume_unique=True), np.setdiff1d(head, node, assume_unique=True)
    apart, size = np.concatenate([more, fewer]), len(node)
    near, far = 100 - percent, 100 + percent
    least = max(1, -(-(len(apart) * far - near * (size + 100 * size // percent)) // far))  # in common with any partner
    with_far = max(least, 1 + (len(apart) * far - near * (size - len(head))) // (2 * far))  # with one too far from the head
    linked = len(apart) * far <= near * (size + len(head))
    return apart[:0] if linked else apart[: len(apart) - least + 1], apart[: len(apart) - with_far + 1]


def _compared(pairs: DataFrame, texts: DataFrame, n: int, percent: int, differences: bool = False) -> DataFrame:
    """Compares the whole sets of each pair (a, b): a, b, linked, and the differences of b from a to find its partners by."""
    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            firsts = batch.drop_duplicates("a")  # rows with one head stand together
            heads = dict(zip(firsts["a"], ngram_sets(firsts["text_a"].tolist(), hasher, n), strict=True))
            linked, asked, offered = [], [], []
            for a, node in zip(batch["a"], ngram_sets(batch["text_b"].tolist(), hasher, n), strict=True):
                common = len(np.intersect1d(heads[a], node, assume_unique=True))
                linked.append(100 * common >= percent * (len(heads[a]) + len(node) - common))
                asks, offers = _prefixes(node, heads[a], percent) if differences else (node[:0], node[:0])
                asked.append(asks.astype(np.int64))
                offered.append(offers.astype(np.int64))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "linked": linked, "asks": asked, "offers": offered})

    schema = "a long, b long, linked boolean, asks array<long>, offers array<long>"
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInPandas(run, schema)


def _open_pairs(compared: DataFrame, shared: DataFrame, labels: DataFrame, sizes: DataFrame, percent: int, store: ScratchTables) -> DataFrame:
    """Pairs (a, b) of different components that may be linked: they share a list, its head, and a difference from it."""
    placed = compared.join(labels.withColumnRenamed("node", "b"), "b", "left").join(sizes.withColumnRenamed("node", "b"), "b")
    placed = placed.select("a", "b", "asks", "offers", "size", F.coalesce("component", "b").alias("component"))
    placed = store(placed, "differences")
    # Only lists in which nodes besides the head are in different components can hold such a pair.
    members = shared.where("node <> head").select("key", F.col("head").alias("a"), F.col("node").alias("b"))
    lists = members.join(placed.select("a", "b", "component"), ["a", "b"]).groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    still_open = members.join(lists.where("low <> high").select("key"), "key", "left_semi").select("a", "b").distinct()
    placed = placed.join(still_open, ["a", "b"], "left_semi")
    families = placed.groupBy("a").agg(F.max(F.size("asks")).alias("far"))
    placed = store(placed.join(families.where("far > 0").select("a"), "a", "left_semi"), "open-differences")
    asking, offering = (
        placed.select("a", F.explode(side).alias("gram"), *[F.col(c).alias(f"{c}_{side}") for c in ("b", "size", "component")])
        for side in ("asks", "offers")
    )
    close = 100 * F.least("size_asks", "size_offers") >= percent * F.greatest("size_asks", "size_offers")
    pairs = asking.join(offering, ["a", "gram"]).where("component_asks <> component_offers").where(close)
    return pairs.select(F.least("b_asks", "b_offers").alias("a"), F.greatest("b_asks", "b_offers").alias("b")).distinct()


def link_near_copies(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked if their sets of n-grams have a Jaccard similarity of
    `percent` or more; component_id is the smallest doc_id reachable by links.
    A document without words, or with a null text, is linked with nothing.

    Documents with equal sets are one node. In each inverted list all nodes are
    first compared with one of them, its head, which joins most groups in
    linear work. Nodes that are still in different components are then compared
    with each other if they differ from a common head in the same n-grams, as
    linked ones must; so no link between different components is missed, and
    a family of copies that agree a little too little stays cheap.
    """
    with scratch_tables(docs.sparkSession) as store:
        described = store(_describe(docs, n), "ngram-sets")
        often = described.where("size = -1").groupBy(F.col("node").alias("gram")).agg(F.sum("often").alias("often"))
        common = often.where(F.col("often") >= OFTEN).orderBy(F.desc("often"), "gram").limit(MOST_COMMON).toPandas()
        rows = described.where("size >= 0").select("doc_id", "size", "node")
        nodes = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("size").alias("size"))

        all_shared = store(_shared_keys(_keys(docs, common, n, percent)), "shared-keys")
        still_shared = store(_shared_keys(_linkable(all_shared, nodes, percent)), "keys-of-candidates")
        shared = store(_with_heads(_shortest_lists(still_shared, nodes, percent)), "keys-with-heads")
        store.drop(all_shared, still_shared)

        involved = shared.select("node").distinct().join(nodes, "node")
        texts = docs.select("doc_id", "text").join(involved, "doc_id").groupBy("node").agg(F.first("text").alias("text"), F.first("size").alias("size"))
        texts = store(texts, "texts-to-compare")
        stars = shared.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
        compared = store(_compared(store(stars, "heads"), texts, n, percent, differences=True), "compared-with-heads")

        links = compared.where("linked").select("a", "b")
        pairs = store(_open_pairs(compared, shared, components(links), texts.select("node", "size"), percent, store), "open-pairs")
        more = store(_compared(pairs, texts, n, percent).where("linked").select("a", "b"), "links-between-components")

        labels = components(links.unionByName(more))
        named = nodes.select("node", "doc_id").join(labels, "node")
        first = named.groupBy("component").agg(F.min("doc_id").alias("first"))
        own = nodes.select("node", F.col("doc_id").alias("own")).join(
            named.join(first, "component").select("node", "first"), "node", "left"
        )
        own = own.select("node", F.coalesce("first", "own").alias("component_id"), F.lit(True).alias("filled"))
        labelled = rows.withColumn("filled", F.col("size") > 0).join(own, ["node", "filled"], "left")
        return stored(labelled.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), "near-copies")


def drop_near_copies(docs: DataFrame, n: int = DROP_WORDS, percent: int = DROP_PERCENT) -> DataFrame:
    """The documents, all columns, with the smallest doc_id of each group of near copies."""
    groups = link_near_copies(docs, n, percent)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return link_near_copies(documents(spark, data_dir))
