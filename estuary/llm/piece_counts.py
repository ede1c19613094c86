"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece inside a word; dynamic
programming over its positions carries the best score and the number of
pieces that reach it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from estuary.llm.common import documents, kept, shared

#: Stands for a blank in front of a word.
MARK = "▁"
#: An unknown codepoint scores this much less than the worst piece.
UNKNOWN = 10.0
#: Words a worker remembers; it forgets all when full, which bounds its memory.
REMEMBERED = 1_000_000
MODEL_FILE = "piece_bpe_32k.model"


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with unigram scores.

    The file ranks pieces without probabilities; by Zipf's law the piece of
    rank r has the log probability -log(r + 2), up to a constant.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    return {piece: -math.log(rank + 2) for rank, piece in enumerate(ordinary)}


class _Words(dict):
    """Piece counts of the words seen lately."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.found = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN

    def __missing__(self, word: str) -> int:
        n = self.count(MARK + word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, word: str) -> int:
        """Pieces of the best segmentation.

        Of equal scores the one whose last piece starts first wins. Unknown
        codepoints in a row make one piece.
        """
        ends: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, match in self.found.iter(word):
            ends[last + 1].append(match)
        score, pieces, unknown = [0.0], [0], [False]
        for end in range(1, len(word) + 1):
            best, count, odd = -math.inf, 0, False
            single = False
            for length, gain in sorted(ends[end], reverse=True):
                single |= length == 1
                if (reached := score[end - length] + gain) > best:
                    best, count, odd = reached, pieces[end - length] + 1, False
            if not single and (reached := score[end - 1] + self.unknown) > best:
                best, count, odd = reached, pieces[end - 1] + (not unknown[end - 1]), True
            score.append(best)
            pieces.append(count)
            unknown.append(odd)
        return pieces[-1]


def count_pieces(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """doc_id and n_tokens, the number of unigram tokens of the whole text.

    Blanks become marks in front of words, as a Metaspace pre-tokenizer does;
    no piece crosses one, so each word is counted on its own and counts of
    frequent words are reused. A null or empty text has no tokens. No rows are
    shuffled; the vocabulary, of fixed size, goes to each task.
    """
    sent = shared(docs.sparkSession, scores)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = kept(sent, _Words)
        for batch in batches:
            counts = [sum([known[w] for w in text.removeprefix(" ").split(" ")]) if text else 0 for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_tokens": counts})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_tokens long")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of all documents."""
    scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return count_pieces(documents(spark, data_dir), scores)
