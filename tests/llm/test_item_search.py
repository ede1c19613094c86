"""Searching test items in documents, and spelling variants, against brute force. All texts are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from estuary.llm import contamination, lexical_search, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n", "One", "one, two; THREE", "É é x1", "漢字 漢字 one", " ".join(f"w{i % 700}" for i in range(30_000)), "one " * 3000]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"w{int(700 * rng.random() ** 3)}" for _ in range(60_000)]
    made = [" ".join(words[a : a + rng.choice([3, 12, 40, 200])]) for a in rng.choices(range(50_000), k=500)]
    return [*ODD, *made, made[0], made[0], made[1].upper()]


@pytest.fixture(scope="module")
def items(texts):
    rng = random.Random(12)
    found = [" ".join(terms(t)[3:40]) for t in rng.sample(texts[20:], 25)]
    return [*found, None, "", "!", "one", "unknown word", "one two three", "漢字", "w1 " * 12, found[0], " ".join(f"w{i}" for i in range(60))]


@pytest.fixture(scope="module")
def tables(spark, texts, items):
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(None, "one two three", 0, "x"), (12, texts[12], 12, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, segment int, item_id string").repartition(3)
    return docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_found_items_match_brute_force(tables):
    docs, items = tables
    expected = []
    windows = collections.defaultdict(set)
    for item in items.collect():
        words = terms(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item["item_id"])
    for doc in docs.collect():
        words, hit, found = terms(doc["text"]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        expected.append((doc["doc_id"], len(words), len(hit), sorted(found)))
    got = [tuple(r) for r in contamination.label_contaminated(docs, items).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected)) and sum(e[2] > 0 for e in expected) > 20
    assert contamination.label_contaminated(docs.where("false"), items).count() == 0
    assert contamination.label_contaminated(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_proximity_matches_allow_words_in_between(spark):
    docs = spark.createDataFrame([(1, "alpha beta very gamma delta"), (2, "alpha beta a very long gamma delta"), (3, "alpha gamma delta")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "alpha beta gamma delta")], "item_id string, text string")
    index = contamination.build_index(docs)
    found = lambda slack: sorted(r["doc"] for r in contamination.find_items(index, items, slack=slack).collect())
    assert (len(found(0)), len(found(1)), len(found(3))) == (0, 1, 2)


def test_ranking_matches_scoring_every_document(tables):
    docs, items = tables
    rows = [(r["doc_id"], collections.Counter(terms(r["text"]))) for r in docs.collect()]
    n, total = sum(bool(c) for _, c in rows), sum(sum(c.values()) for _, c in rows)
    holders = collections.Counter(t for _, c in rows for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in holders}
    expected = []
    for item in items.collect():
        asked = set(terms(item["text"])) & set(weight)
        scored = []
        for i, (doc_id, c) in enumerate(rows):
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if c[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, i))
        for rank, (score, none, doc_id, _) in enumerate(sorted(scored)[:10], 1):
            expected.append((item["item_id"], rank, None if none else doc_id, -score))
    got = sorted(tuple(r) for r in lexical_search.rank_documents(docs, items).collect())
    assert got == sorted(expected) and len(got) > 200
    assert lexical_search.rank_documents(docs.where("false"), items).count() == lexical_search.rank_documents(docs, items.where("false")).count() == 0


def test_bounds_are_never_below_the_score():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 300, rng.integers(1, 400)) ** 2 for _ in range(100)]
    found = [np.unique(d.astype(np.uint64), return_counts=True) for d in docs]
    doc = np.repeat(np.arange(100), [len(t) for t, _ in found])
    names, often = (np.concatenate(c) for c in zip(*found, strict=True))
    sizes, asked = np.array(list(map(len, docs))), np.unique(names)
    queries = [rng.choice(len(asked), 20, replace=False) for _ in range(15)]
    scoring = lexical_search.Scoring(asked, np.bincount(np.searchsorted(asked, names)), queries, 100, int(sizes.sum()))
    close = 0
    for group, bits, slices in lexical_search._signatures(doc, names, often, 100):
        for before, most in scoring.bounds(sizes[group], bits, slices):
            for i in range(most.shape[1]):
                exact = np.array(scoring.exact(docs[group[before + i]].astype(np.uint64), range(15)))
                assert (most[:, i] >= exact).all()
                close += (most[:, i] <= 1.3 * exact).sum()
    assert close > 1000


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_comparing_all_words(spark):
    rng = random.Random(13)
    words = ["bookkeeper", "aaaaaaa", "aaaaaa", "élèvesß", "ÉlÈvesß"]
    for _ in range(250):
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at : at + rng.choice([0, 1, 1])] = rng.choice(["", rng.choice("abké"), word[at] * 2])
        words.append("".join(word))
    counts = {w: rng.choice([1, 5, 6, 9, 30, 200, 1000]) for w in words}
    text = " ".join(f"{w.upper() if w.isascii() else w}." * n for w, n in counts.items())
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "short 123 other4word")], "doc_id long, text string")
    held = {re.sub("[A-Z]", lambda m: m[0].lower(), w): n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = {}
    for w, n in held.items():
        others = sorted((-m, v) for v, m in held.items() if near(v, w))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        expected[w] = [form, None, n, len(others), held[form] if form else None]
    for w, row in expected.items():
        root = w
        while expected[root][0]:
            root = expected[root][0]
        row[1] = root
    got = {r["word"]: list(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    assert got == expected and sum(row[3] > 1 for row in expected.values()) > 50
    assert spelling_variants.spelling_variants(docs.where("doc_id > 1")).count() == 0
