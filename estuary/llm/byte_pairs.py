"""Byte-level BPE: encoding whole texts to token ids, and decoding ids to bytes.

Pre-tokenising runs on arrays of codepoint classes instead of a pattern. The
split rules only look at the class of a codepoint and of its neighbours, so
each codepoint is a transition function that forgets all but the last class:
composing these functions along the text comes down to comparing the class
array with shifted copies of itself, for all positions at once.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import documents, kept, shared

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
#: Codepoints with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that follow an apostrophe as one piece.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pieces a worker remembers; it forgets all when full, which bounds its memory.
REMEMBERED = 1_000_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def codepoint_classes() -> np.ndarray:
    """The class of every codepoint."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str, classes: np.ndarray) -> list[int]:
    """Offsets in codepoints at which the pieces of `text` start, and its length."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return [0]
    kind = classes[points]
    start = np.ones(n + 1, bool)
    start[1:n] = kind[1:] != kind[:-1]
    runs = start[:n].copy()
    white = kind == SPACE
    # The last white space before a word leaves its run; a blank joins the word.
    last = white.copy()
    last[:-1] &= ~white[1:]
    last[-1] = False
    start[:n] |= last
    start[1:n] &= ~(last[:-1] & (points[:-1] == 0x20))
    for i in np.flatnonzero((points == 0x27) & runs & start[:n]).tolist():
        for ending in ENDINGS:
            if text.startswith(ending, i + 1):
                start[i + 1 : i + 1 + len(ending)] = False
                start[i + 1 + len(ending)] = True
                break
    return np.flatnonzero(start).tolist()


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank merges first, the leftmost on ties."""
    return [ranks[piece]] if piece in ranks else _merge_long(piece, ranks)


def mergeable_pairs(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ids that merge, as sorted 64-bit keys, and the id that each becomes."""
    found = {-1: 0}  # never looked up; a vocabulary of bytes alone has no pairs
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                found[left << 32 | right] = rank
    keys = np.array(sorted(found), np.int64)
    return keys, np.array([found[k] for k in keys.tolist()], np.int64)


def merge_all(pieces: list[bytes], ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """What `merge` gives for each piece, as packed 32-bit integers.

    All pieces merge in step: each round finds the pair of lowest rank in
    every piece that still has one.
    """
    out = [array("i", (ranks[p],)).tobytes() if p in ranks else b"" for p in pieces]
    which = np.array([i for i, ids in enumerate(out) if not ids and pieces[i]], np.int64)
    if not len(which):
        return out
    keys, merged = pairs
    far = 1 << 30  # above every rank

    def rank_at(at: np.ndarray) -> np.ndarray:
        """The rank, and then the place, of the pairs that start at these parts."""
        pair = ids[at] << 32 | ids[at + 1]
        spot = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where((keys[spot] == pair) & (owner[at] == owner[at + 1]), merged[spot], far)

    single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    ids = np.append(single[np.frombuffer(b"".join([pieces[i] for i in which.tolist()]), np.uint8)], 0)
    owner = np.append(np.repeat(which, [len(pieces[i]) for i in which.tolist()]), -1)  # a last part that belongs to no piece
    rank = np.append(rank_at(np.arange(len(ids) - 1)), far)
    while len(ids) > 1:
        starts = np.flatnonzero(np.diff(owner[:-1], prepend=-1))
        low = np.minimum.reduceat(rank[:-1] << 32 | np.arange(len(ids) - 1), starts)
        at, going = low & 0xFFFFFFFF, low >> 32 < far
        if not going.all():
            ends = np.append(starts[1:], len(ids) - 1)
            packed = ids.astype(np.int32)
            for i, a, b in zip(owner[starts[~going]].tolist(), starts[~going].tolist(), ends[~going].tolist(), strict=True):
                out[i] = packed[a:b].tobytes()
        stay = np.append(np.repeat(going, np.diff(starts, append=len(ids) - 1)), True)
        at = at[going]
        ids[at] = rank[at]
        stay[at + 1] = False
        at = np.cumsum(stay)[at] - 1
        ids, owner, rank = ids[stay], owner[stay], rank[stay]
        before = at[at > 0] - 1
        rank[at], rank[before] = rank_at(at), rank_at(before)
    return out


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges from a heap over linked parts, which also suits a line of thousands of letters."""
    import heapq

    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the start of a part; 0 marks one merged away
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not j or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (k := before[i]) >= 0 and (r := ranks.get(piece[k:stop])) is not None:
            heapq.heappush(heap, (r, k, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class _Pieces(dict):
    """Ids of the pieces seen lately, as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray]):
        super().__init__()
        self.ranks, self.pairs = ranks, pairs

    def learn(self, pieces: set[str]) -> None:
        """Encode those of the pieces that are new, but for long ones, which hardly come again."""
        if len(self) + len(pieces) > REMEMBERED:
            self.clear()
        new = [p for p in pieces.difference(self) if len(p) <= 64]
        self.update(zip(new, merge_all([p.encode("utf-8", "replace") for p in new], self.ranks, self.pairs), strict=True))

    def __missing__(self, piece: str) -> bytes:
        return array("i", merge(piece.encode("utf-8", "replace"), self.ranks)).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text: doc_id, ids array<int>, offsets array<int>.

    `offsets` holds the codepoint at which each piece of the text starts, with
    its end last. A null or empty text has no ids. No rows are shuffled; the
    ranks, a vocabulary of fixed size, go to each task.
    """
    sent = shared(docs.sparkSession, (ranks, mergeable_pairs(ranks), codepoint_classes()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, classes = kept(sent, lambda data: (_Pieces(*data[:2]), data[2]))
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.iloc[first : first + 500]
                texts = [text or "" for text in rows["text"]]
                offsets = [piece_starts(text, classes) for text in texts]
                pieces = [[text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] for text, cuts in zip(texts, offsets, strict=True)]
                known.learn(set().union(*pieces))
                ids = [np.frombuffer(b"".join(map(known.__getitem__, p)), np.int32) for p in pieces]
                offsets = [np.array(cuts, np.int32) for cuts in offsets]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "ids": ids, "offsets": offsets})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds `decoded`, the bytes that `ids` stand for, to the rows of `encode`."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = [b""] * (max(sent.value.values()) + 1)
        for token, rank in sent.value.items():
            tokens[rank] = token
        for batch in batches:
            yield pd.Series([b"".join([tokens[i] for i in ids.tolist()]) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", joined("ids"))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: its number of ids, a digest of the ids, and one of the bytes they decode to."""
    back = decode(encode(docs, ranks).select("doc_id", "ids"), ranks)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents and decodes them again."""
    return encode_and_decode(documents(spark, data_dir), default_ranks())
