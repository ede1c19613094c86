"""Finding and removing personal data, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. A word beside
such a value can identify it even when the value itself is masked. How
strongly it does is estimated from the corpus: a term t leaves
-log2 p(value | t) bits of uncertainty about the value, which is the value's
information content minus its pointwise mutual information with the term.
Terms that leave too few bits are removed as well, wherever they stand: in a
text without the value they still lead to it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.llm.common import documents, kept, shared, small, stored

#: Kinds of spans, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: A term discloses a value if it leaves at most so many bits of uncertainty, seen in so many different contexts.
MOST_BITS, LEAST_CONTEXTS = 1.0, 3
#: Words on either side of a value that count as its context.
REACH = 8
BROADCAST_TERMS = 500_000
#: Checksums, modulo this, by which tasks pass over words that are surely no disclosing terms.
SLOTS = 1 << 24
#: Words of which a task remembers whether it can pass over them.
REMEMBERED = 1_000_000

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits, as it would have started with the run.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPANS = "array<struct<kind:int,start:int,end:int>>"
TERMS = "array<struct<term:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and start, in codepoints."""
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            if 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append((3, *m.span()))
    return found


def _bare(word: str) -> str:
    """The term that a word stands for."""
    return word.strip(".,;:!?()\"'").lower()


def _covered(starts: list[int], values: list[tuple[int, int, int]]) -> set[int]:
    """Which of the words that begin at `starts` have a part in a value."""
    covered = set()
    for _, a, b in values:
        covered.update(range(max(0, bisect_right(starts, a) - 1), bisect_left(starts, b)))
    return covered


def _context(text: str, values: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int]]:
    """(value, term, context) for the words around each value, with a hash of them all."""
    words = [m.span() for m in WORD.finditer(text)]
    starts = [a for a, _ in words]
    covered = _covered(starts, values)
    for kind, a, b in values:
        first, last = max(0, bisect_right(starts, a) - 1), bisect_left(starts, b)
        near = [i for i in range(max(0, first - REACH), min(len(words), last + REACH)) if i not in covered]
        terms = [_bare(text[s:e]) for s, e in (words[i] for i in near)]
        value = f"{kind}:{text[a:b].lower()}"
        context = hash_words(" ".join(terms))
        for term in terms:
            if term:
                yield value, term, context


def hash_words(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _near(docs: DataFrame) -> DataFrame:
    """(row_id, value, term, context): a row for each term beside a value."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_id, text in zip(batch["row_id"].tolist(), batch["text"], strict=True):
                if text and (values := find_values(text)):
                    rows += [(row_id, *t) for t in _context(text, values)]
            yield pd.DataFrame(rows, columns=["row_id", "value", "term", "context"])

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "text")
    return rows.mapInPandas(run, "row_id long, value string, term string, context long")


class _Possible(dict):
    """Whether a word can be one of the terms whose slots are set."""

    def __init__(self, slots: np.ndarray):
        super().__init__()
        self.slots = slots

    def __missing__(self, word: str) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        found = bool(self.slots[zlib.crc32(_bare(word).encode("utf-8", "replace")) % SLOTS])
        if len(word) <= 64:
            self[word] = found
        return found


def _spans(docs: DataFrame, keep: list[str], terms: DataFrame) -> DataFrame:
    """`keep`, row_id, spans (of values) and words (outside them that can be one of `terms`) of every row."""
    slots = np.zeros(SLOTS, bool)
    slots[terms.select((F.crc32("term") % SLOTS).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    sent = shared(docs.sparkSession, slots)

    def words(text: str, values: list[tuple[int, int, int]], possible: _Possible) -> list[dict]:
        if not any(map(possible.__getitem__, WORD.findall(text))):
            return []
        found = [m.span() for m in WORD.finditer(text)]
        covered = _covered([a for a, _ in found], values)
        return [
            {"term": _bare(text[a:b]), "start": a, "end": b} for i, (a, b) in enumerate(found) if i not in covered and possible[text[a:b]]
        ]

    @F.pandas_udf(f"struct<spans:{SPANS},words:{TERMS}>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        possible = kept(sent, _Possible)
        for batch in batches:
            spans = [find_values(text or "") for text in batch]
            yield pd.DataFrame(
                {
                    "spans": [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans],
                    "words": [words(text or "", s, possible) for text, s in zip(batch, spans, strict=True)],
                }
            )

    return docs.select(*keep, F.monotonically_increasing_id().alias("row_id"), found("text").alias("found"))


def disclosing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """(value, term) for terms that leave at most MOST_BITS bits of uncertainty about a value.

    `near` has a row for each term beside a value. The evidence must come from
    LEAST_CONTEXTS different surroundings, so copies of one text don't count.
    """
    together = near.groupBy("value", "term").agg(
        F.countDistinct("row_id").alias("n_both"), F.countDistinct("context").alias("contexts")
    )
    together = stored(together.where(F.col("contexts") >= LEAST_CONTEXTS), "terms-beside-values")
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    bare = F.transform(words, lambda w: F.regexp_replace(w, "^[.,;:!?()\"']+|[.,;:!?()\"']+$", ""))
    terms = small(together.select("term").distinct(), BROADCAST_TERMS)
    each = docs.select(F.explode(F.array_distinct(bare)).alias("term")).join(terms, "term", "left_semi")
    seen = each.groupBy("term").agg(F.count("*").alias("n_term"))
    return together.join(seen, "term").where(-F.log2(F.col("n_both") / F.col("n_term")) <= MOST_BITS).select("value", "term")


def find_private(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of every row, and `spans`: what to remove from its text, by kind and start.

    A null text has no spans. Base spans are never dropped; spans of the kind
    `term` are added for every word, in any text, that discloses a value.
    """
    terms = stored(disclosing_terms(docs, _near(docs)).select("term").distinct(), "disclosing-terms")
    rows = stored(_spans(docs, keep, terms), "personal-data")
    words = rows.where("size(found.words) > 0").select("row_id", F.explode("found.words").alias("w")).select("row_id", "w.*")
    kind = F.lit(KINDS.index("term"))
    added = words.join(small(terms, BROADCAST_TERMS), "term", "left_semi").groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct(kind.alias("kind"), "start", "end"))).alias("added")
    )
    spans = F.concat("found.spans", F.coalesce("added", F.array().cast(SPANS)))
    return rows.join(added, "row_id", "left").select(*keep, spans.alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """doc_id and text with each span replaced by its kind in brackets; removed terms leave `[term]`."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            done, parts = 0, []
            for s in sorted(found, key=lambda s: (s["start"], s["kind"])):
                if s["start"] >= done:
                    parts += [text[done : s["start"]], f"[{KINDS[s['kind']]}]"]
                done = max(done, s["end"])
            out.append(text if text is None else "".join(parts) + text[done:])
        return pd.Series(out, dtype=object)

    return find_private(docs, ["doc_id", "text"]).select("doc_id", masked("text", "spans").alias("text"))


def _is_kind(kind: int):
    return lambda span: span["kind"] == kind


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the base spans, and all spans as text."""
    rows = find_private(docs, ["doc_id"])
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    counts = [F.size(F.filter("spans", _is_kind(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return rows.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data, and terms that disclose it, in all documents."""
    return span_report(documents(spark, data_dir))
