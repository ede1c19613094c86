"""Ranking documents for a query by its terms, through bit-sliced Bloom signatures.

The signature of a document marks, for each of its terms, how often it occurs at
least: once, twice, four times and so on. Signatures are kept in slices: one bitmap
over many documents per signature bit. Reading the slices of a term tells for
all these documents at once how often it can occur in them, never too few. With
the terms' weights this bounds every document's score from above. The best
bounded documents are scored exactly, which gives each query a score to reach;
then every document whose bound reaches it is scored exactly. So the ranking is
exact, and texts are only read again for documents that could be in it.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import documents, item_blocks, stored
from estuary.llm.words import TermHasher, mix

#: Documents found for a query.
TOP = 10
#: Bits per mark in a signature, bits set by each, and the largest slice table of one segment in bytes.
BITS, PROBES, TABLE = 12, 3, 1 << 22
#: Levels of how often a term occurs: at least 1, 2, 4 and so on.
LEVELS = 16
#: Pairs of a term and a document looked at together; it bounds the memory of a task.
AT_ONCE = 1 << 21
#: Candidates up to which they are sent to the documents; beyond it both are shuffled.
BROADCAST_CANDIDATES = 2_000_000


def _bits(terms: np.ndarray, level, size: int) -> np.ndarray:
    """The signature bits, of `size`, for each term at a level: one row per probe."""
    name = mix(terms + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (name >> np.uint64(32)) | np.uint64(1)
    return np.stack([(name + np.uint64(p) * step) & np.uint64(size - 1) for p in range(PROBES)]).astype(np.int64)


def _signatures(doc: np.ndarray, terms: np.ndarray, often: np.ndarray, docs: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """(documents, size, slices) for documents with about as many marks, so that all their signatures have one size."""
    levels = np.frexp(often.astype(float))[1]  # marks of a term: as many as its number has binary digits
    marks = np.bincount(doc, levels, docs).astype(np.int64)
    sizes = 1 << np.ceil(np.log2(np.maximum(8, marks * BITS))).astype(np.int64)
    ends = np.searchsorted(doc, np.arange(docs + 1))
    for size in np.unique(sizes[marks > 0]).tolist():
        alike = np.flatnonzero((sizes == size) & (marks > 0))
        many = max(8, 8 * TABLE // size)
        for group in np.split(alike, range(many, len(alike), many)):
            slices = np.zeros((size, -(-len(group) // 8) * 8), bool)
            for column, d in enumerate(group.tolist()):
                own, level = terms[ends[d] : ends[d + 1]], levels[ends[d] : ends[d + 1]]
                for reached in range(min(LEVELS, int(level.max()))):
                    slices[_bits(own[level > reached], reached, size), column] = True
            yield group, size, np.packbits(slices, axis=1)


def build_signatures(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """One row per segment of documents: its number, doc_ids, sizes in terms, the slices, and how many documents hold each `asked` term.

    Only documents with a term are in it. `asked` are term hashes in ascending order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, number = TermHasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            found, sizes = [], []
            for first, words, bounds in hasher.chunks(batch["text"].tolist()):
                lengths = np.diff(bounds)
                sizes.append(lengths)
                text = np.repeat(np.arange(first, first + len(lengths)), lengths)
                order = np.lexsort((words, text))
                text, words = text[order], words[order]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (words[1:] != words[:-1])][: len(words)])
                found.append((text[new], words[new], np.diff(new, append=len(words))))
            if not found:
                continue
            doc, terms, often = map(np.concatenate, zip(*found, strict=True))
            sizes, names = np.concatenate(sizes), batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            known = np.minimum(np.searchsorted(sent.value, terms), len(sent.value) - 1)
            holders = np.bincount(known[sent.value[known] == terms], minlength=len(sent.value))
            for group, size, slices in _signatures(doc, terms, often, len(names)):
                held = np.flatnonzero(holders)
                row = {
                    "segment": number,
                    "doc_ids": names.iloc[group].tolist(),
                    "sizes": sizes[group].tolist(),
                    "bits": size,
                    "slices": slices.tobytes(),
                    "terms": held.tolist(),
                    "holders": holders[held].tolist(),
                }
                holders[:] = 0  # counted once per batch
                number += 1
                yield pd.DataFrame([row])

    schema = f"segment long, doc_ids array<{kind}>, sizes array<int>, bits int, slices binary, terms array<int>, holders array<int>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


class Scoring:
    """Scores of documents for queries, in whole numbers.

    A term's weight falls with the share of documents that hold it. It counts
    the more, the more often the term occurs, but with less and less gain, and
    the less, the longer the document is.
    """

    def __init__(self, terms: np.ndarray, holders: np.ndarray, queries: list[np.ndarray], docs: int, words: int):
        self.terms, self.queries, self.docs, self.words = terms, queries, docs, words
        self.weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def gains(self, often: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a unit of weight gains from a term that occurs so often in a document of so many terms."""
        length = 10 + 90 * sizes.astype(np.int64) * self.docs // self.words
        return 1_000_000_000 * often // (1000 * often + 8 * length)

    def bounds(self, sizes: np.ndarray, bits: int, slices: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(documents before these, scores): for groups of documents, the most that each query (row) can score in each of them."""
        width = max(1, AT_ONCE // (8 * len(self.terms)))
        for a in range(0, slices.shape[1], width):
            part, own = slices[:, a : a + width], sizes[8 * a : 8 * (a + width)]
            often = np.zeros((len(self.terms), len(own)), np.int64)
            open_terms, alive = np.arange(len(self.terms)), None
            for level in range(LEVELS):
                marked = np.bitwise_and.reduce(part[_bits(self.terms[open_terms], level, bits)], axis=0)
                alive = marked if alive is None else alive & marked
                some = alive.any(axis=1)
                open_terms, alive = open_terms[some], alive[some]
                if not len(open_terms):
                    break
                most = (2 << level) - 1 if level < LEVELS - 1 else np.iinfo(np.int32).max
                seen = np.unpackbits(alive, axis=1, count=len(own)).view(bool)
                often[open_terms] = np.where(seen, np.minimum(most, own), often[open_terms])
            scores = self.weights[:, None] * self.gains(often, own)
            yield 8 * a, np.stack([scores[q].sum(0) for q in self.queries])

    def exact(self, words: np.ndarray, queries: np.ndarray) -> list[int]:
        """The scores of one document, given as its terms, for some queries."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        often = np.bincount(at[self.terms[at] == words], minlength=len(self.terms))
        scores = self.weights * self.gains(often, np.array(len(words)))
        return [int(scores[self.queries[q]].sum()) for q in queries]


def _rescored(docs: DataFrame, candidates: DataFrame, sent) -> DataFrame:
    """(query, doc_id, score) above 0 of every document whose id is among the stored candidates (query, doc_id)."""
    wanted = candidates.groupBy(F.col("doc_id").alias("own")).agg(F.collect_set("query").alias("queries"))
    if candidates.count() <= BROADCAST_CANDIDATES:
        wanted = F.broadcast(wanted)
    rows = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("own"))).drop("own")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, scoring = TermHasher(), sent.value
        for batch in batches:
            scores = []
            for first, words, bounds in hasher.chunks(batch["text"].tolist()):
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
                    scores.append(scoring.exact(words[a:b], batch["queries"].iloc[i]))
            which = np.repeat(np.arange(len(batch)), batch["queries"].map(len))
            if len(which):
                yield pd.DataFrame({"query": np.concatenate(batch["queries"]), "doc_id": batch["doc_id"].array[which], "score": np.concatenate(scores)})

    return rows.mapInPandas(run, f"query int, doc_id {kind}, score long").where("score > 0")


def _best(scored: DataFrame, by: str, top: int) -> DataFrame:
    """The `top` rows of each query with the highest `by`, ties by doc_id, and their rank."""
    order = Window.partitionBy("query").orderBy(F.desc(by), F.asc_nulls_last("doc_id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: pd.DataFrame, top: int) -> DataFrame | None:
    """(query, item, rank, doc_id, score) for the items, `item` being the number of an item; None if nothing can be found."""
    spark, asked = docs.sparkSession, {}
    for first, words, bounds in TermHasher().chunks(items["text"].tolist()):
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
            if b > a:
                asked[i] = np.unique(words[a:b])
    if not asked:
        return None
    terms = np.unique(np.concatenate(list(asked.values())))
    index = stored(build_signatures(docs, terms), "signatures")
    n, words = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    if not n:
        return None
    counted = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n")).toPandas()
    holders = np.zeros(len(terms), np.int64)
    holders[counted["terms"].to_numpy()] = counted["n"].to_numpy()
    scoring = Scoring(terms, holders, [np.searchsorted(terms, q) for q in asked.values()], n, words)
    sent = spark.sparkContext.broadcast(scoring)

    def bounded(least, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best bounded documents of each segment, or with `least` all that can reach this score for a query."""
        scoring = sent.value
        for batch in batches:
            for segment in batch.itertuples():
                slices = np.frombuffer(segment.slices, np.uint8).reshape(segment.bits, -1)
                for before, most in scoring.bounds(np.asarray(segment.sizes), segment.bits, slices):
                    if least is None:
                        k = min(top, most.shape[1])
                        doc = np.argpartition(-most, k - 1, axis=1)[:, :k].reshape(-1)
                        query = np.repeat(np.arange(len(most)), k)
                    else:
                        query, doc = np.nonzero(most >= least.value[:, None])
                    yield pd.DataFrame({"segment": segment.segment, "query": query, "doc": doc + before, "most": most[query, doc]})

    def candidates(least=None) -> DataFrame:
        found = index.select("segment", "sizes", "bits", "slices").mapInPandas(functools.partial(bounded, least), "segment long, query int, doc int, most long")
        return found.where("most > 0").join(index.select("segment", "doc_ids"), "segment").select("query", F.get("doc_ids", "doc").alias("doc_id"), "most")

    likely = stored(_best(candidates(), "most", top), "best-bounded")
    tried = _best(_rescored(docs, likely, sent), "score", top)
    reached = tried.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= top).toPandas()
    least = np.ones(len(asked), np.int64)
    least[reached["query"].to_numpy()] = reached["least"].to_numpy()
    able = stored(candidates(spark.sparkContext.broadcast(least)), "able-to-rank")
    numbers = spark.createDataFrame(list(enumerate(asked)), "query int, item long")
    return _best(_rescored(docs, able, sent), "score", top).join(F.broadcast(numbers), "query")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents with the highest score above 0 for the text of each item.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z as a-z. Equal scores go by ascending doc_id, a null one
    last. Repeated rows are documents of their own, as are items that repeat
    an item_id. Null and empty texts are never found and find nothing. Items are
    searched in blocks of bounded size.
    """
    spark, name, doc = docs.sparkSession, items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {name}, rank int, doc_id {doc}, score long")
    for block in item_blocks(items):
        found = _search_block(docs, block, top)
        if found is not None:
            names = spark.createDataFrame(list(enumerate(block["item_id"])), f"item long, item_id {name}")
            ranked = ranked.unionByName(stored(found.join(F.broadcast(names), "item").select(*ranked.columns), "ranked-documents"))
    return ranked


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
