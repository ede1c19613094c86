"""Compressed token files: whole texts as token ids, range-coded in independent blocks.

Each block starts from a reset model and carries a checksum, so any block can
be read alone. The model predicts an id from the two ids before it (order 2)
and from the last one (order 1); how far either is trusted adapts to how both
did lately in the same state. An id that neither predicted is coded by
order 0: the adaptive frequency of its bit length, then its lower bits. All
blocks of a segment are coded in step, one array element per block.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from estuary.llm.common import documents, kept, shared, small, stored
from estuary.session import fresh_path

#: Ids in a block, and blocks coded in step.
BLOCK, LANES = 2048, 4096
#: Slots that remember what followed two ids, and one id; powers of two.
SLOTS_2, SLOTS_1 = 1024, 512
#: The bit lengths of ids share so many units, a power of two.
LENGTH_UNITS = 4096
#: Words a worker remembers, each up to so many bytes; it forgets all when full, which bounds its memory.
REMEMBERED, LONGEST_WORD = 400_000, 64
#: Bytes of text whose words are numbered together.
TOGETHER = 1 << 24
BROADCAST_SEGMENTS = 1_000_000
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


class _Model:
    """Predictions for one id in each of `lanes` blocks.

    A slot holds the id that followed last, and above it how far that is trusted.
    """

    def __init__(self, lanes: int):
        lane = np.arange(lanes, dtype=np.int32)
        self.from_2, self.from_1, self.from_state = lane * SLOTS_2, lane * SLOTS_1, lane * 32
        self.last, self.previous = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.slots_2, self.slots_1 = np.zeros(lanes * SLOTS_2, np.int32), np.zeros(lanes * SLOTS_1, np.int32)
        # How often either order was right lately in each state, of 32768: order 2 in the lower half, order 1 above.
        self.hits = np.full(lanes * 32, 8192 << 16 | 8192, np.int32)
        # Cumulative shares of the bit lengths 0 to 16, of LENGTH_UNITS in all; one column per block.
        self.lengths = np.repeat((np.arange(18) * LENGTH_UNITS // 17).astype(np.int16)[:, None], lanes, axis=1)
        self.seen, self.step = np.zeros(17 * lanes, np.int8), 0
        self.lane, self.lanes = np.arange(lanes), lanes

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both predicted ids, and their shares of 1 << _UNITS; the rest, at least _LEAST_REST, is order 0's."""
        self.at_2 = (((self.last * 20261 + self.previous * 12007) >> 5 & SLOTS_2 - 1) + self.from_2).astype(np.int64)
        self.at_1 = ((self.last & SLOTS_1 - 1) + self.from_1).astype(np.int64)
        slot_2, slot_1 = self.slots_2[self.at_2], self.slots_1[self.at_1]
        two, one, self.trust_2, self.trust_1 = slot_2 & 65535, slot_1 & 65535, slot_2 >> 16, slot_1 >> 16
        apart = (two != one).astype(np.int32)
        self.state = (((self.trust_2 << 2) + self.trust_1 << 1) + apart + self.from_state).astype(np.int64)
        hits = self.hits[self.state]
        self.rate_2, self.rate_1 = hits & 65535, hits >> 16
        share_2 = (self.rate_2 * (_MOST_KNOWN - 32) >> 15) + 16
        share_1 = (((_MOST_KNOWN - 1 - share_2) * self.rate_1 >> 15) + 1) * apart
        return two, one, share_2, share_1

    def interval(self, by_2, by_1, share_2, share_1, length) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of what is coded: order 2's id, else order 1's, else a bit length by order 0."""
        both = share_2 + share_1
        rest = (1 << _UNITS) - both
        self.at_length = at = length * self.lanes + self.lane
        start = both + (rest * self.lengths.take(at) >> _LENGTH_BITS)
        end = both + (rest * self.lengths.take(at + self.lanes) >> _LENGTH_BITS)
        start = np.where(by_1, share_2, start) * ~by_2
        return start, np.where(by_2, share_2, np.where(by_1, both, end)) - start

    def learn(self, ids: np.ndarray, by_2: np.ndarray, by_1: np.ndarray, known: np.ndarray) -> None:
        two, one = by_2.astype(np.int32), by_1.astype(np.int32)
        rate_2 = self.rate_2 + ((two * 32767 - self.rate_2) >> 4)
        rate_1 = self.rate_1 + ((one * 32767 - self.rate_1) >> 4) * (1 - two)
        self.hits[self.state] = (rate_1 << 16) + rate_2
        self.slots_2[self.at_2] = ids + (np.minimum(self.trust_2 + 1, 3) * two << 16)
        self.slots_1[self.at_1] = ids + (np.minimum(self.trust_1 + 1, 3) * one << 16)
        self.seen[self.at_length] += ~known
        self.step += 1
        if self.step % _SETTLE == 0:
            # For each id that order 0 coded, the shares move towards all or nothing, but keep their least units.
            below = np.cumsum(self.seen.reshape(17, -1), axis=0, dtype=np.int32)
            aim = below * (LENGTH_UNITS - 17 * _LEAST_UNITS) + below[-1] * (_BOUNDS * _LEAST_UNITS - self.lengths[1:])
            self.lengths[1:] += (aim >> 5).astype(np.int16)
            self.seen[:] = 0
        self.previous, self.last = self.last, ids


_LENGTHS = np.array([i.bit_length() for i in range(1 << 16)], np.int8)
_BOUNDS = np.arange(1, 18, dtype=np.int32)[:, None]
_SETTLE = 16  # ids after which the shares of the bit lengths change, below 32
# A share has 15 bits and an id at most 15 lower bits, so an interval of 30 bits can hold both. Intervals
# have up to 62 bits and shift out 32 at a time, once an id at most.
_UNITS, _FULL, _LEAST = 15, 1 << 62, 1 << 30
# Each bit length keeps so many units; order 0 keeps as much as makes them a share of at least 1.
_LENGTH_BITS, _LEAST_UNITS = LENGTH_UNITS.bit_length() - 1, 8
_LEAST_REST = LENGTH_UNITS // _LEAST_UNITS
_MOST_KNOWN = (1 << _UNITS) - _LEAST_REST


def _encode_lanes(ids: np.ndarray) -> list[bytes]:
    lanes, steps = ids.shape
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, _FULL)
    # One column per block. Words can exceed 32 bits by a carry, which settles when they are packed.
    words = np.zeros((steps + 3, lanes), np.int64)
    flat, used = words.reshape(-1), lanes + np.arange(lanes)
    for column in ids.T.copy():
        now = column.astype(np.int32)
        two, one, share_2, share_1 = model.predict()
        by_2, by_1, length = now == two, now == one, _LENGTHS[column].astype(np.int32)
        start, share = model.interval(by_2, by_1, share_2, share_1, length)
        known = by_2 | by_1
        bits = np.maximum(length - 1, 0) * ~known
        width >>= _UNITS
        low += width * start
        width *= share
        width >>= bits
        low += width * (now & ((1 << bits) - 1))
        at = np.flatnonzero(width < _LEAST)
        value, place = low[at], used[at]
        flat[place] = value >> 30
        used[at] = place + lanes
        low[at] = (value & _LEAST - 1) << 32
        width[at] <<= 32
        model.learn(now, by_2, by_1, known)
    flat[used] = (low + _LEAST - 1) >> 30  # the one number of 32 bits inside the last interval
    used //= lanes
    for i in range(int(used.max()), 0, -1):
        words[i - 1] += words[i] >> 32
    packed = words[1 : used.max() + 1].astype(np.uint32).T.astype(">u4")
    return [row[:n].tobytes() for row, n in zip(packed, used.tolist(), strict=True)]


def _decode_lanes(blocks: list[bytes], steps: int) -> np.ndarray:
    lanes = len(blocks)
    rows = np.zeros((lanes, max(map(len, blocks)) // 4 + 3), np.uint32)
    for row, block in zip(rows, blocks, strict=True):
        row[: len(block) // 4] = np.frombuffer(block, ">u4")
    words = rows.T.copy()
    code = words[0].astype(np.int64) << 30 | words[1] >> 2
    words[:-1] = words[:-1] << 30 | words[1:] >> 2  # what follows the first 62 bits, 32 at a time
    model, flat, used = _Model(lanes), words.reshape(-1), lanes + np.arange(lanes)
    width, ids = np.full(lanes, _FULL), np.zeros((steps, lanes), np.uint16)
    for step in range(steps):
        two, one, share_2, share_1 = model.predict()
        width >>= _UNITS
        value = (code // width).astype(np.int32)
        both = share_2 + share_1
        by_2, known = value < share_2, value < both
        # The last unit of the bit lengths whose share starts at or before the value.
        place = ((((value - both + 1) << _LENGTH_BITS) - 1) / ((1 << _UNITS) - both)).astype(np.int16)
        length = np.add.reduce((model.lengths[1:17] <= place).view(np.int8), axis=0, dtype=np.int8).astype(np.int32)
        start, share = model.interval(by_2, known, share_2, share_1, length)
        bits = np.maximum(length - 1, 0) * ~known
        code -= width * start
        width *= share
        width >>= bits
        lower = code // width
        code -= width * lower
        at = np.flatnonzero(width < _LEAST)
        place = used[at]
        code[at] = code[at] << 32 | flat[place]
        used[at] = place + lanes
        width[at] <<= 32
        now = np.where(known, np.where(by_2, two, one), (1 << length >> 1) + lower.astype(np.int32))
        ids[step] = now
        model.learn(now, by_2, now == one, known)
    return ids.T


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code ids below 65536 in blocks of BLOCK; the last one is filled up with zeros."""
    if not len(ids):
        return []
    steps = min(BLOCK, len(ids))
    blocks = np.zeros((-(-len(ids) // steps), steps), np.uint16)
    blocks.reshape(-1)[: len(ids)] = ids
    return [b for i in range(0, len(blocks), LANES) for b in _encode_lanes(blocks[i : i + LANES])]


def decode_blocks(blocks: list[bytes], n: int) -> np.ndarray:
    """The n ids that `encode_blocks` was given."""
    if not n:
        return np.zeros(0, np.uint16)
    lanes = [_decode_lanes(blocks[i : i + LANES], min(BLOCK, n)) for i in range(0, len(blocks), LANES)]
    return np.concatenate(lanes).reshape(-1)[:n]


#: ASCII punctuation that ends a word; an apostrophe can belong to it.
_MARKS = re.sub("[a-zA-Z0-9'\\s]", "", string.printable)
_END_MARKS = _MARKS.encode()
#: Lower-case letters that no accent is split from.
_SMALL = string.ascii_lowercase + "".join(c for c in map(chr, range(0xDF, 0x100)) if c.isalpha())
_LETTERS = re.compile(f"[{_SMALL}]+").fullmatch


class _Words(dict):
    """Ids of the words seen lately, as packed 16-bit integers.

    The fewer different words there are, the less there is to encode: if the
    tokenizer ignores case and parts words from marks, so does this.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # The names of special tokens in a text are ordinary text. Pickling a tokenizer drops this option.
        tokenizer.encode_special_tokens = True
        change, part = tokenizer.normalizer, tokenizer.pre_tokenizer
        if not all(t.special for t in tokenizer.get_added_tokens_decoder().values()):
            change = part = None  # an added token can hold marks and capitals
        self.ignores_case = change is not None and change.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.parts_marks = part is not None and all(len(part.pre_tokenize_str(c + m)) == 2 for m in _MARKS for c in "a\xe9")
        # Then a word of these letters reaches the tokenizer's model whole, those beyond ASCII as `letters` has them.
        self.letters = None
        if self.ignores_case and self.parts_marks and change.normalize_str(_SMALL) == _SMALL:
            letters = {ord(c): part.pre_tokenize_str(c)[0][0] for c in _SMALL}
            if [w for w, _ in part.pre_tokenize_str(_SMALL)] == [_SMALL.translate(letters)] and all(letters[ord(c)] == c for c in string.ascii_lowercase):
                self.letters, self.tokenize = letters, tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.parts_marks and not word.isalpha():
            bare = word.rstrip(_END_MARKS)
            if b"" != bare != word and _LETTERS(text, 0, len(text) - len(word) + len(bare)):
                return self[bare] + self[word[len(bare) :]]
        if self.letters and _LETTERS(text):
            found = [t.id for t in self.tokenize(text if text.isascii() else text.translate(self.letters))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        ids = array("H", found).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: pd.Series | pa.Array) -> Iterator[bytes]:
        """The packed ids of each text."""
        texts = pa.array(texts, pa.string())
        together = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
        ends = [*(np.flatnonzero(np.diff(together)) + 1).tolist(), len(texts)]
        for start, end in zip([0, *ends], ends, strict=False):
            coded = self._encode_together(texts[start:end])
            pa.default_memory_pool().release_unused()  # coding needs the memory next
            yield from coded

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        """Arrow numbers the words of several texts, so that each is looked up once."""
        texts = texts.fill_null("")
        if self.ignores_case:
            # Some letters have an accented form in lower case only, so accents that follow as characters of their own need the case.
            accents = pc.match_substring(texts.cast(pa.binary()), b"\xcc")
            texts = pc.if_else(accents, texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        known = [self[w] for w in numbered.dictionary.cast(pa.binary()).to_pylist()]
        ids = pa.array(known, pa.large_binary()).take(numbered.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()


def write_tokens(docs: DataFrame, tokenizer: Tokenizer, end_id: int, path: str) -> None:
    """Write the ids of all texts, each followed by `end_id`, in ascending doc_id order below `path`.

    The folder holds Parquet files with one row per segment of about
    BLOCK * LANES ids: the documents in it, their lengths, the coded blocks
    and a checksum of each. The tokenizer must drop white space, so that words
    can be encoded on their own, and have ids below 65536. A null text is an
    empty one. Texts are shuffled once, by ranges of doc_id.
    """
    sent = shared(docs.sparkSession, tokenizer)
    end = np.array([end_id], np.uint16).tobytes()

    def segment(number: int, names: list[pa.Array], parts: list[bytes]) -> pa.RecordBatch:
        ids, lengths = np.frombuffer(b"".join(parts), np.uint16), [len(p) // 2 for p in parts]
        parts.clear()
        blocks = encode_blocks(ids)
        names = pa.concat_arrays(names)
        row = {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "segment": pa.array([number], pa.int32()),
            "n_tokens": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
            "lengths": pa.array([lengths], pa.list_(pa.int64())),
            "blocks": pa.array([blocks], pa.list_(pa.binary())),
            "checksums": pa.array([[zlib.crc32(b) for b in blocks]], pa.list_(pa.int64())),
        }
        return pa.RecordBatch.from_pydict(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, names, parts, size = kept(sent, _Words), 0, [], [], 0
        for batch in batches:
            done = 0
            for i, ids in enumerate(known.encode(batch["text"]), 1):
                parts.append(ids + end)
                size += len(parts[-1]) // 2
                if size >= BLOCK * LANES:
                    yield segment(number, [*names, batch["doc_id"][done:i]], parts)
                    number, names, parts, size, done = number + 1, [], [], 0, i
            names.append(batch["doc_id"][done:])
        if parts:
            yield segment(number, names, parts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, segment int, n_tokens long, doc_ids array<{kind}>, lengths array<long>, blocks array<binary>, checksums array<long>"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document in the files.

    A block that doesn't match its checksum raises an error.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(segment: pa.Table) -> pa.Table:
        row = {name: segment[name][0] for name in segment.column_names}
        shard, number, blocks = row["shard"].as_py(), row["segment"].as_py(), row["blocks"].as_py()
        if [zlib.crc32(b) for b in blocks] != row["checksums"].as_py():
            raise ValueError(f"damaged block in shard {shard}, segment {number}")
        ids = decode_blocks(blocks, row["n_tokens"].as_py()).astype(np.int32)
        starts = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy())])
        n = len(starts) - 1
        return pa.table(
            {
                "shard": np.full(n, shard, np.int32),
                "segment": np.full(n, number, np.int32),
                "doc_id": row["doc_ids"].values,
                "inside": starts[:-1],
                "ids": pa.ListArray.from_arrays(starts.astype(np.int32), ids),
            }
        )

    # One row per segment, summed per shard first: running sums never see documents.
    segments = files.select("shard", "segment", "n_tokens")
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("all"))
    shards = shards.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("before"))
    own = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n_tokens")
    offsets = segments.withColumn("own", own).join(shards, "shard")
    offsets = small(stored(offsets.select("shard", "segment", (F.col("own") + F.col("before")).alias("offset")), "segment-offsets"), BROADCAST_SEGMENTS)
    # As groups, segments reach a task one at a time, so it never holds more than one.
    rows = files.groupBy("shard", "segment").applyInArrow(decoded, f"shard int, segment int, doc_id {kind}, inside long, ids array<int>")
    return rows.join(offsets, ["shard", "segment"]).select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "ids")


@F.pandas_udf(LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in ids], dtype="int64")


def write_and_read(docs: DataFrame, tokenizer: Tokenizer, end_id: int, path: str) -> DataFrame:
    """Write token files and report each document's place, length and checksum from what they hold."""
    write_tokens(docs, tokenizer, end_id, path)
    back = read_tokens(docs.sparkSession, path)
    return back.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_checksum("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as compressed token files, read back."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return write_and_read(documents(spark, data_dir), tokenizer, END_ID, fresh_path(spark, "token-files"))
