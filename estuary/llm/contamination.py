"""Finding test items in training documents through a positional inverted index.

The index is a table of segments. Each holds, for some documents, every term's
places in ascending order. A window of an item occurs where the lists of its
terms agree once each is shifted by the term's place in the window. Lists are
intersected from the rarest term on, so frequent terms are only looked up
where all rarer ones fit.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from estuary.llm.common import documents, item_blocks, stored
from estuary.llm.words import TermHasher

#: Words in a window; an item with fewer words is one window.
WINDOW = 10
#: Free places between two texts of a segment, so that no match reaches from one into the next.
GAP = 1000
#: Places looked up at once; it bounds the memory of a task.
AT_ONCE = 1 << 21


def build_index(docs: DataFrame) -> DataFrame:
    """The postings of all terms of all documents, one row per segment of about half a million characters.

    doc_ids and sizes list the segment's documents and their numbers of words.
    terms are 64-bit hashes in ascending order, counts the lengths of their
    lists, and places the lists one after the other, each as the difference
    from the place before it. A null text has no words. A very long text is a
    segment of its own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, number = TermHasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, words, bounds in hasher.chunks(batch["text"].tolist()):
                sizes = np.diff(bounds)
                places = np.arange(len(words)) + GAP * np.repeat(np.arange(1, len(sizes) + 1), sizes)
                order = np.argsort(words, kind="stable")
                ordered = words[order]
                new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(words)])
                row = {
                    "segment": number,
                    "doc_ids": batch["doc_id"].iloc[first : first + len(sizes)].astype(object).where(lambda s: s.notna(), None).tolist(),
                    "sizes": sizes.tolist(),
                    "terms": ordered[new].tobytes(),
                    "counts": np.diff(new, append=len(words)).astype(np.int32).tobytes(),
                    "places": np.diff(places[order], prepend=0).astype(np.int32).tobytes(),
                }
                yield pd.DataFrame([row])
                number += 1

    schema = f"segment long, doc_ids array<{kind}>, sizes array<int>, terms binary, counts binary, places binary"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def item_windows(items: pd.DataFrame, window: int = WINDOW) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the number of the item of each window, and the hashes of the window's terms."""
    found: dict[int, list] = {}
    for first, words, bounds in TermHasher().chunks(items["text"].tolist()):
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b > a:
                n = min(window, b - a)
                rows = np.lib.stride_tricks.sliding_window_view(words[a:b], n)
                found.setdefault(n, []).append((np.full(len(rows), first + i), rows))
    return {n: tuple(map(np.concatenate, zip(*rows, strict=True))) for n, rows in found.items()}


def occurrences(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, windows: np.ndarray, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(window, place) wherever every term of a window stands within `slack` words of its place in it.

    The place is that of the window's first word, reckoned from its rarest term.
    """
    at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    known = np.flatnonzero((terms[at] == windows).all(1))
    if not len(known):
        return
    at = at[known]
    order = np.argsort(counts[at], axis=1, kind="stable")  # the rarest term of each window first
    at = np.take_along_axis(at, order, 1)
    starts = np.cumsum(counts) - counts
    keys = (np.repeat(np.arange(len(terms)), counts) << 32) + places
    many = counts[at[:, 0]].astype(np.int64)
    cuts = np.searchsorted(np.cumsum(many), np.arange(AT_ONCE, many.sum() + AT_ONCE, AT_ONCE), "left") + 1
    for a, b in zip(np.r_[0, cuts[:-1]], np.minimum(cuts, len(known)), strict=True):
        if a >= b:
            continue
        row = np.repeat(np.arange(a, b), many[a:b])
        inside = np.arange(len(row)) - np.repeat(np.cumsum(many[a:b]) - many[a:b], many[a:b])
        place = places[starts[at[row, 0]] + inside] - order[row, 0]
        for turn in range(1, windows.shape[1]):
            wanted = (at[row, turn] << 32) + place + order[row, turn]
            nearest = np.searchsorted(keys, wanted - slack)
            fits = keys[np.minimum(nearest, len(keys) - 1)] - wanted
            fits = (nearest < len(keys)) & (fits <= slack) & (fits >= -slack)
            row, place = row[fits], place[fits]
        yield known[row], place


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where windows of `window` words of the items occur: (segment, doc, item_id, first, last).

    doc numbers the documents of a segment. first and last are the stretches
    of words that windows of the item cover, `last` exclusive. With `slack`, terms
    may stand up to so many words away from their place (proximity matches).
    Items are sent to the segments in blocks of bounded size; the index is
    searched where it lies. Null texts and items without words match nothing.
    """
    if window + slack >= GAP:
        raise ValueError(f"windows must be shorter than {GAP} words")
    spark, kind = index.sparkSession, items.schema["item_id"].dataType.simpleString()

    def search(sent, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, windows = sent.value
        for batch in batches:
            for segment in batch.itertuples():
                terms, counts = np.frombuffer(segment.terms, np.uint64), np.frombuffer(segment.counts, np.int32)
                if not len(terms):
                    continue
                places = np.cumsum(np.frombuffer(segment.places, np.int32), dtype=np.int64)
                # First place of each text; a match lies in the last text that begins before it.
                begins = np.cumsum(segment.sizes) - segment.sizes + GAP * np.arange(1, len(segment.sizes) + 1)
                found = [
                    np.stack([np.searchsorted(begins, place, "right") - 1, item[row], place, place + n])
                    for n, (item, rows) in windows.items()
                    for row, place in occurrences(terms, counts, places, rows, slack)
                ]
                found = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((4, 0), np.int64)
                if not found.shape[1]:
                    continue
                doc, item, first, last = found
                new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])]
                apart = np.flatnonzero(new | np.r_[True, first[1:] > last[:-1]])
                first, last = first[apart] - begins[doc[apart]], last[np.r_[apart[1:], len(doc)] - 1] - begins[doc[apart]]
                groups = np.flatnonzero(new)
                cuts = np.searchsorted(apart, groups[1:])
                yield pd.DataFrame(
                    {
                        "segment": segment.segment,
                        "doc": doc[groups],
                        "item_id": names.iloc[item[groups]].array,
                        "first": np.split(np.maximum(first, 0).astype(np.int32), cuts),
                        "last": np.split(last.astype(np.int32), cuts),
                    }
                )

    schema = f"segment long, doc int, item_id {kind}, first array<int>, last array<int>"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items):
        sent = spark.sparkContext.broadcast((block["item_id"], item_windows(block, window)))
        found = found.unionByName(index.mapInPandas(functools.partial(search, sent), schema))
    return found


@F.pandas_udf(LongType())
def _covered(first: pd.Series, last: pd.Series) -> pd.Series:
    """Words that the stretches cover, each counted once."""
    out = []
    for a, b in zip(first, last, strict=True):
        order = np.argsort(a, kind="stable")
        a, b = a[order], np.maximum.accumulate(b[order])
        out.append(int((b - np.maximum(a, np.r_[0, b[:-1]])).clip(0).sum()))
    return pd.Series(out, dtype="int64")


def label_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a found window) and the sorted item_ids found.

    Repeated rows and null ids are documents of their own; items that repeat
    an item_id count as one.
    """
    index = stored(build_index(docs), "positional-index")
    found = stored(find_items(index, items, window), "items-in-documents")
    found = found.groupBy("segment", "doc").agg(
        F.collect_set("item_id").alias("items"), F.flatten(F.collect_list("first")).alias("first"), F.flatten(F.collect_list("last")).alias("last")
    )
    found = found.select("segment", "doc", F.array_sort("items").alias("items"), _covered("first", "last").alias("n_hit"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("doc", "d"))
    none = F.array().cast(found.schema["items"].dataType)
    return rows.join(found, ["segment", "doc"], "left").select(
        F.col("d.doc_ids").alias("doc_id"),
        F.col("d.sizes").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    rows = label_contaminated(documents(spark, data_dir), items)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
