"""Removing passages that occur more than once anywhere, found by recompression.

Recompression replaces words by longer and longer symbols: first runs of a
word, then pairs of neighbours of which the first falls in one half of the
alphabet and the second in the other, then runs and pairs of these, and so on.
A symbol's name is a hash of what it stands for, so all tasks name alike
without a common dictionary. What is merged depends on the nearest symbols
only: equal passages consist of equal symbols but for a few at their ends.

High symbols stand for long passages. One that occurs again, followed by equal
words, shows at once that all windows starting in it are repeated. Only its first
occurrence then stands for these windows when single windows are compared,
so a text with thousands of copies is compared once.

Repeats too short to share a high symbol are found through low ones. Each
window is filed under the lowest symbol of its inner part, with the words that
all such windows share. Only windows whose symbol and surroundings occur again
can be repeated; their whole word sequences are then compared.

Passages are equal if two unrelated 64-bit hashes of their words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import documents
from estuary.llm.words import WordHasher, mix, sequences
from estuary.session import ScratchTables, scratch_tables, stored

#: Words in a passage.
WINDOW = 35
#: Words of a window at either end whose symbols may depend on its surroundings, and the most words in a low symbol.
MARGIN, LONGEST = 4, 4
#: Rounds of naming runs and pairs for high symbols; each makes symbols a third longer, these about 18 words.
ROUNDS = 10
#: Keys with more than this share of all rows are joined without a shuffle; there are fewer than 1 / HOT of them.
HOT = 0.001


def _row() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("row")


def _merge(name: np.ndarray, start: np.ndarray, first: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Give each symbol marked in `first` and the one after it one name."""
    both = np.flatnonzero(first)
    name = name.copy()
    name[both] = mix(name[both] * np.uint64(0x9E3779B97F4A7C15) + name[both + 1] + np.uint64(seed))
    left = np.ones(len(name), bool)
    left[both + 1] = False
    return name[left], start[left]


def symbols(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols after a round of naming runs and pairs; none spans two texts.

    A run of two is named. Longer runs stay spelled out, as a window could
    cut them anywhere; their words never pair with one another.
    """
    start = np.arange(len(words))
    same = np.zeros(len(words) + 1, bool)
    same[1:-1] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    run = same[1:] & ~same[:-1]
    run[:-1] &= ~same[2:]
    name, start = _merge(words, start, run, 1)
    half = (mix(name ^ np.uint64(0x632BE59BD9B4E019)) >> np.uint64(40)) & np.uint64(1) == 1
    pair = np.zeros(len(name), bool)
    pair[:-1] = half[:-1] & ~half[1:] & (text_of[start[:-1]] == text_of[start[1:]])
    return _merge(name, start, pair, 2)


def high_symbols(words: np.ndarray, text_of: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols after several rounds of naming whole runs, then pairs; none spans two texts."""
    name, start = words, np.arange(len(words))
    for seed in range(rounds):
        text = text_of[start]
        new = np.ones(len(name), bool)
        new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        length = np.diff(at, append=len(name)).astype(np.uint64)
        name, start, text = name[at], start[at], text[at]
        name = np.where(length > 1, mix(name * np.uint64(0x9E3779B97F4A7C15) + length), name)
        half = mix(name + np.uint64(seed)) & np.uint64(1) == 1
        pair = np.zeros(len(name), bool)
        pair[:-1] = half[:-1] & ~half[1:] & (text[:-1] == text[1:])
        name, start = _merge(name, start, pair, seed)
    return name, start


def _anchors(words: np.ndarray, text_of: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a chunk: the word at which its lowest inner symbol starts, and a hash of the words around it."""
    name, start = symbols(words, text_of)
    order = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    order[start] = mix(name) >> np.uint64(1)
    width, reach = window - 2 * MARGIN - LONGEST + 1, 1
    lowest = np.arange(len(words))
    while reach < width:
        step = min(reach, width - reach)
        a, b = lowest[: len(lowest) - step], lowest[step:]
        lowest = np.where(order[b] < order[a], b, a)
        reach += step
    anchor = lowest[MARGIN : MARGIN + max(0, len(words) - window + 1)]
    # All windows with this anchor hold the words from MARGIN before it to the end of the earliest of them.
    shared = sequences(words, window - width + 1)
    return anchor, shared[anchor - MARGIN]


def _chunks(texts: list, hasher: WordHasher, window: int) -> Iterator[tuple]:
    """(number of the first text, words, bounds, text of each word) of each chunk that can hold a window."""
    for first, words, bounds in hasher.chunks(texts):
        if len(words) >= window:
            yield first, words, bounds, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _span(first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """`count` windows from the one that starts at word `first`, as one integer."""
    return (first.astype(np.int64) << 32) | count


def _covered(spans: np.ndarray, length: int, more: int = 0) -> np.ndarray:
    """Which of `length` places lie in a span, each lengthened by `more`."""
    edges = np.zeros(length + 1, np.int64)
    first = spans >> 32
    np.add.at(edges, first, 1)
    np.add.at(edges, first + (spans & 0xFFFFFFFF) + more, -1)
    return np.cumsum(edges[:-1]) > 0


def _keys(texts: DataFrame, window: int) -> DataFrame:
    """(row, span, key, check): high symbols with the windows that start in them, and low symbols with span 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            row = batch["row"].to_numpy()
            for first, words, bounds, text_of in _chunks(batch["text"].tolist(), hasher, window):
                name, start = high_symbols(words, text_of)
                last = np.minimum(np.append(start[1:], len(words)), bounds[text_of[start] + 1] - window + 1)
                full = last > start
                name, start, last = name[full], start[full], last[full]
                key = mix(name + (last - start).astype(np.uint64))
                check = hasher.spans(words, start, last + window - 1)
                text = text_of[start]
                yield pd.DataFrame({"row": row[first + text], "span": _span(start - bounds[text], last - start), "key": key.astype(np.int64), "check": check.astype(np.int64)})
                anchor, context = _anchors(words, text_of, window)
                new = text_of[: len(anchor)] == text_of[window - 1 :]
                new[1:] &= (anchor[1:] != anchor[:-1]) | ~new[:-1]
                yield pd.DataFrame({"row": row[first + text_of[: len(anchor)][new]], "span": 0, "key": context[new].astype(np.int64), "check": 0})

    return texts.mapInPandas(run, "row long, span long, key long, check long")


def _repeated(store: ScratchTables, found: DataFrame) -> DataFrame:
    """The rows whose key and check occur more than once, with `first`, the lowest row that has them.

    Counts are pre-aggregated by task. A passage in a third of all documents
    is among the few broadcast ones, so its rows stay where they are.
    """
    keys = ["key", "check"]
    again = store(found.groupBy(*keys).agg(F.count("*").alias("n"), F.min("row").alias("first")).where("n > 1"), "repeated-keys")
    often = F.col("n") > HOT * found.count()
    hot, rest = again.where(often).drop("n"), again.where(~often).drop("n")
    others = found.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return found.join(F.broadcast(hot), keys).unionByName(others.join(rest, keys))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, spans): the windows of each text that occur again, in it or elsewhere.

    A span holds the number of a window's first word in its upper 32 bits and in
    the lower ones how many windows from there on are repeated. `row` is a hash
    of doc_id and text.
    """
    texts = docs.select(_row(), "text")

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            row, again, known = batch["row"].to_numpy(), batch["contexts"].tolist(), batch["known"].tolist()
            for first, words, bounds, text_of in _chunks(batch["text"].tolist(), hasher, window):
                _, context = _anchors(words, text_of, window)
                found = np.zeros(len(context), bool)
                for i in np.flatnonzero(np.diff(bounds) >= window).tolist():
                    inner = slice(bounds[i], bounds[i + 1] - window + 1)
                    found[inner] = np.isin(context[inner], np.asarray(again[first + i], np.int64).astype(np.uint64))
                    found[inner] &= ~_covered(np.asarray(known[first + i], np.int64), inner.stop - inner.start)
                at = np.flatnonzero(found)
                key, check = sequences(words, window)[at], hasher.spans(words, at, at + window)
                text = text_of[at]
                yield pd.DataFrame({"row": row[first + text], "span": _span(at - bounds[text], 1), "key": key.astype(np.int64), "check": check.astype(np.int64)})

    with scratch_tables(docs.sparkSession) as store:
        filed = store(_keys(texts, window), "passage-symbols")
        shared = store(_repeated(store, filed).select("row", "span", "key", (F.col("row") == F.col("first")).alias("stands")), "repeated-symbols")
        store.drop(filed)
        known = F.when((F.col("span") != 0) & ~F.col("stands"), F.col("span"))
        open_texts = shared.groupBy("row").agg(F.collect_set(F.when(F.col("span") == 0, F.col("key"))).alias("contexts"), F.collect_set(known).alias("known"))
        found = store(texts.join(open_texts, "row").mapInPandas(passages, "row long, span long, key long, check long"), "passages")
        spans = _repeated(store, found).select("row", "span").unionByName(shared.where("span <> 0").select("row", "span"))
        return stored(spans.groupBy("row").agg(F.collect_set("span").alias("spans")), "repeated-passages")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, text, n_words and n_removed: every word in a repeated window is gone, all its occurrences included.

    Words are runs of characters other than ASCII white space; those left are
    joined by one blank. Windows are judged on the given texts. A null or empty
    text has no words. Repeated rows repeat each other's passages and both lose
    them. Very long texts are handled whole, one at a time. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                total.append(len(words))
                if spans is not None:
                    words = list(compress(words, ~_covered(spans, len(words), window - 1)))
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "text": texts, "n_words": total, "n_removed": removed})

    rows = docs.select("doc_id", "text", _row()).join(repeated_windows(docs, window), "row", "left").select("doc_id", "text", "spans")
    return rows.mapInPandas(run, f"doc_id {kind}, text string, n_words long, n_removed long")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated, and a digest of what is left."""
    left = remove_repeated_passages(documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
