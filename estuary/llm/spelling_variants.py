"""Grouping spelling variants of words by their permuterm rotations.

A word with an end mark is turned so that each of its characters stands last in
one rotation. Words that differ in that character share the rest of the
rotation, and a word that lacks it is the rest itself. So every rotation is
filed under its text without the last character, and under its whole text; the
words of one file are neighbours by one replaced, inserted or deleted
character. A file holds at most one word per letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estuary.llm.common import stored

#: Shortest word, fewest occurrences, and how many times more frequent the form of a word must be.
LENGTH, OCCURRENCES, TIMES = 6, 5, 5
#: Different words a task counts before it passes the counts on.
HELD = 1_000_000
#: Marks the end of a word; not a letter.
END = "$"
LETTERS = "a-zÀ-ÿ"


def count_words(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(word, n): maximal runs of Latin letters with at least `length` of them, A-Z as a-z, in all texts.

    Each task counts before anything is shuffled. A null text has no words;
    repeated rows count as often as they stand there.
    """
    runs = re.compile(f"[{LETTERS}]{{{length},}}")

    def table(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(counts.keys(), dtype=object), "n": pd.Series(counts.values(), dtype="int64")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(runs.findall(text.encode("utf-8", "replace").lower().decode()))
            if len(counts) >= HELD:
                yield table(counts)
                counts.clear()
        yield table(counts)

    return docs.select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each of the (word, n) with a neighbour: how many it has, and the most frequent one.

    Neighbours differ by exactly one inserted, deleted or replaced character.
    Ties go to the first word in code-point order. Deleting any character of a
    doubled letter gives the same word, so only the first of them is tried
    for it.
    """
    marked = F.concat("word", F.lit(END))
    turned = F.concat(F.substr(marked, F.col("i")), F.substr("word", F.lit(1), F.col("i") - 1))
    rows = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i")).withColumn("key", turned)
    last = F.expr("substr(word, i - 1, 1)")
    doubled = (F.col("i") > 2) & (F.expr("substr(word, i - 2, 1)") == last)
    whole = F.struct("key", F.lit("").alias("letter"), F.lit(True).alias("deletes"))
    cut = F.struct(F.expr("substr(key, 1, length(key) - 1)").alias("key"), last.alias("letter"), (~doubled).alias("deletes"))
    filed = rows.select("n", F.explode(F.when(F.col("i") > 1, F.array(whole, cut)).otherwise(F.array(whole))).alias("f"))
    files = filed.groupBy("f.key").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "f.letter", "f.deletes"))).alias("held"))
    files = files.where("size(held) > 1")
    # The text before the end mark follows the letter in the word, the text after it precedes it.
    word = lambda m: F.concat(F.substring_index("key", END, -1), m["letter"], F.substring_index("key", END, 1))
    spelled = F.transform("held", lambda m: F.struct(m["less"].alias("less"), word(m).alias("word"), m["letter"].alias("letter"), m["deletes"].alias("deletes")))
    files = files.select(F.array_sort(spelled).alias("held"))
    near = lambda a: F.filter("held", lambda b: (a["word"] != b["word"]) & (((a["letter"] != "") & (b["letter"] != "")) | (a["deletes"] & b["deletes"])))
    each = files.select(F.explode(F.transform("held", lambda m: F.struct(m["word"].alias("word"), near(m).alias("near")))).alias("m"))
    each = each.select("m.word", F.size("m.near").alias("n_near"), F.get("m.near", F.lit(0)).alias("best")).where("n_near > 0")
    found = each.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best.less", "best.word")).alias("best"))
    return found.select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"))


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Each (word, n) with its number of neighbours, its form and its root.

    The form is the most frequent neighbour, if it is at least `times` as frequent
    as the word. The root is reached by following forms to the last one. As
    each step multiplies the frequency, chains are short and have no loops.
    """
    rows = words.join(near_words(words), "word", "left")
    fits = F.col("form_n") >= times * F.col("n")
    rows = rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n"))
    rows = stored(rows, "variants")
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, occurrences: int = OCCURRENCES) -> DataFrame:
    """Variants among the words that occur at least `occurrences` times in all texts, see `group_variants`."""
    return group_variants(stored(count_words(docs).where(F.col("n") >= occurrences), "words"))
