"""Language identification by prediction by partial matching.

Per language a tree of byte contexts, up to ORDER bytes deep, holds how often
each byte followed. A byte costs the bits of its probability in the longest
known context; a byte never seen there costs an escape and is looked up in the
next shorter one, down to eight plain bits. The end of a text escapes from
every context. The language with the shortest code wins.

The counts are frozen after training, so a code length is a sum over the
strings of a text: each string in a tree adds what its last byte saves against
the shorter context, and what it costs to escape from it later. Only strings
in some tree are kept, each with the languages that know it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.llm.common import documents

#: Bytes in the longest context.
ORDER = 3
#: How often a context of two bytes or more must have been seen in a language to stand in its tree.
SEEN = 20
#: Labelled documents of each language from which it is learned, on average; they are chosen by a hash of the id.
TRAINING_DOCUMENTS = 3000
#: Bits a byte from which a text is taken to be in no language.
NOISE_BITS = 6.5
UNKNOWN = "und"
#: Bytes of a text that are looked up at once.
CHUNK = 1 << 20


def _strings(data: np.ndarray, first: int = 0) -> Iterator[np.ndarray]:
    """All strings of 1 to ORDER + 1 bytes that end at `first` or later, as integers with a leading 1."""
    data = data.astype(np.int64)
    strings = data | 256
    for length in range(1, min(ORDER + 1, len(data)) + 1):
        yield strings[max(0, first - length + 1) :]
        strings = (strings[:-1] << 8) | data[length:]


def _parts(data: np.ndarray) -> Iterator[list[np.ndarray]]:
    """The strings that end in each CHUNK bytes of a text, by length."""
    for at in range(0, len(data), CHUNK):
        before = min(at, ORDER)
        yield list(_strings(data[at - before : at + CHUNK], before))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def count_strings(labelled: DataFrame) -> DataFrame:
    """lang, string, n: how often each string of a tree occurs in all rows of (text, lang)."""

    def counted(lang: str, found: list[np.ndarray]) -> pd.DataFrame:
        string, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
        return pd.DataFrame({"lang": lang, "string": string, "n": n})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = []
                for part in (p for text in texts for p in _parts(_bytes(text))):
                    found += part
                    if sum(map(len, found)) >= CHUNK * ORDER:
                        yield counted(lang, found)
                        found = []
                yield counted(lang, found)

    counts = labelled.select("lang", "text").mapInPandas(run, "lang string, string long, n long")
    counts = counts.groupBy("lang", "string").agg(F.sum("n").alias("n"))
    context = F.shiftright("string", 8)
    seen = F.sum("n").over(Window.partitionBy("lang", context))
    return counts.withColumn("seen", seen).where((context < 1 << 16) | (F.col("seen") >= SEEN)).drop("seen")


class CodeLengths:
    """The bits that a text takes in each language, from the counts (lang, string, n) of their trees."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        rows = counts.assign(lang=np.searchsorted(self.langs, counts["lang"]) if self.langs else 0, context=counts["string"] // 256)
        known = rows.groupby(["lang", "context"])["n"].agg(total="sum", kinds="count").reset_index()
        known["escape"] = -np.log2(known["kinds"] / (known["total"] + known["kinds"]))
        rows = rows.merge(known, on=["lang", "context"])
        rows["price"] = -np.log2(rows["n"] / (rows["total"] + rows["kinds"]))
        # A string's end without its first byte is at least as frequent, so the tree holds it too.
        place = 256 ** ((np.log2(rows["string"]) // 8).astype(np.int64) - 1)
        shorter = rows[["lang", "string", "price"]].rename(columns={"string": "end", "price": "before"})
        rows = rows.assign(end=rows["string"] % place + place).merge(shorter, on=["lang", "end"], how="left")
        later = known[["lang", "context", "escape"]].rename(columns={"context": "string", "escape": "later"})
        rows = rows.merge(later, on=["lang", "string"], how="left")
        weight = rows["price"] - rows["escape"] - rows["before"].fillna(8.0) + rows["later"].fillna(0.0)

        self.start = np.zeros(len(self.langs))
        self.start[known.loc[known["context"] == 1, "lang"]] = known.loc[known["context"] == 1, "escape"]
        string, lang, weight = rows["string"].to_numpy(np.int64), rows["lang"].to_numpy(np.int64), weight.to_numpy(np.float32)
        # One and two bytes have a plain table, longer strings a hash table that leads to their languages.
        self.short = np.zeros((1 << 17, len(self.langs)), np.float32)
        brief = string < 1 << 17
        self.short[string[brief], lang[brief]] = weight[brief]
        order = np.argsort(string[~brief], kind="stable")
        self.lang, self.weight = lang[~brief][order], weight[~brief][order]
        names, self.first, self.count = np.unique(string[~brief][order], return_index=True, return_counts=True)
        self._index(names)

    def _index(self, names: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, (2 * len(names)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.names, self.row = np.zeros(size, np.int64), np.zeros(size, np.int32)
        left, slot = np.arange(len(names)), self._slot(names)
        while len(left):
            free = np.flatnonzero(self.names[slot] == 0)
            self.names[slot[free]] = names[left[free]]
            self.row[slot[free]] = left[free]
            lost = self.names[slot] != names[left]
            left, slot = left[lost], (slot[lost] + 1) % size

    def _slot(self, strings: np.ndarray) -> np.ndarray:
        return ((strings.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _rows(self, strings: np.ndarray) -> np.ndarray:
        """The rows of those strings that some tree holds."""
        found, slot = [], self._slot(strings)
        while len(strings):
            held = self.names[slot]
            same = held == strings
            found.append(self.row[slot[same]])
            on = ~same & (held != 0)
            strings, slot = strings[on], (slot[on] + 1) % len(self.names)
        return np.concatenate([*found, np.zeros(0, np.int32)])

    def of(self, data: np.ndarray) -> np.ndarray:
        bits = 8.0 * len(data) + (len(data) + 1) * self.start
        for part in _parts(data):
            for strings in part[:2]:
                bits += self.short[strings].sum(0, dtype=np.float64)
            rows = [self._rows(strings) for strings in part[2:]]
            if rows:
                rows = np.concatenate(rows)
                count = self.count[rows]
                entry = np.repeat(self.first[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
                bits += np.bincount(self.lang[entry], self.weight[entry], len(bits))
        return bits


def learn(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> CodeLengths:
    """The trees of all languages, from rows of (doc_id, text, lang) with a language.

    Frequent languages are thinned to about `per_language` documents; whole
    texts are counted. Only the counts of frequent contexts come to the driver.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    rates = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    rate = F.lit(1.0)
    for lang, value in rates.items():
        rate = F.when(F.col("lang") == lang, F.lit(value)).otherwise(rate)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000
    return CodeLengths(count_strings(labelled.where(chosen)).toPandas())


def identify(docs: DataFrame, model: CodeLengths) -> DataFrame:
    """lang_pred, score and bits_per_byte of every whole text, after the columns doc_id and row.

    score is the probability of the language if all are equally likely. A text
    that is null or has no letter is `und` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<lang_pred:string,score:double,bits_per_byte:double>"

    @F.pandas_udf(kind)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        for batch in batches:
            found = []
            for text in batch:
                if text is None or not model.langs:
                    found.append((UNKNOWN, 0.0, 0.0))
                    continue
                data = _bytes(text)
                bits = model.of(data)
                best = int(bits.argmin())
                odds = np.exp2(np.maximum(bits[best] - bits, -1000.0)).sum()
                found.append((model.langs[best], 1 / odds, bits[best] / max(1, len(data))))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "bits_per_byte"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    return docs.withColumn("language", F.when(letters, predicted("text")).otherwise(none))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def label_languages(docs: DataFrame) -> DataFrame:
    """Predicts the language of every document, learning from two thirds of the labelled ones.

    held_out marks the third by a checksum of the id that training never sees.
    """
    out = _held_out()
    model = learn(docs.where(~F.coalesce(out, F.lit(False))).select("doc_id", "text", "lang"))
    rows = docs.select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "text")
    return identify(rows, model).select("doc_id", "held_out", "language.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents, all columns, whose text is in one of the learned languages."""
    model = learn(docs.select("doc_id", "text", "lang"))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    known = (F.col("language.lang_pred") != UNKNOWN) & (F.col("language.bits_per_byte") < NOISE_BITS)
    return identify(rows, model).where(known).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return label_languages(documents(spark, data_dir))
