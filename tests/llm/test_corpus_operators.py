"""The corpus operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from estuary.llm import (
    byte_pairs,
    exact_copies,
    language_id,
    near_copies,
    neighbours,
    piece_counts,
    private_data,
    repeated_passages,
    source_mix,
    token_files,
)
from estuary.llm.words import WordHasher

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(30_000))
TEXTS = [
    None, "", " \n\t", "one", "one two three", "one  two\nthree", "onetwothree", "It's 3 o'clock, don't  go!\n\n", LONG, LONG + " x",
    "the cat sat on the mat and looked at the dog for a very long time today", "the cat sat on the mat and looked at the dog for a very long time today",
    "été à la plage 漢字 😀", "x" * 5000, "a " * 80, "mail joe.doe@example.com, call +1 (555) 010-9999", "4111 1111 1111 1111 from 10.0.0.1 or 10.0.0.256",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None, ""][i % 4], i, i) for i, t in enumerate(TEXTS)]
    rows += [rows[10], (None, "no id", "en", "a", 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hash int, node int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_exact_copies_group_texts_equal_but_for_white_space(docs, none):
    rows = pairs(docs)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t)
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[bare(t)].append((-len(t), -1 if i is None else i))
    got = exact_copies.label_copies(docs).collect()
    assert len(got) == len(rows) and sum(r["kept"] for r in got) == len(groups)
    texts = dict(rows)
    for r in got:
        own = groups[bare(texts[r["doc_id"]])]
        assert (r["group_size"], -1 if r["keep_id"] is None else r["keep_id"]) == (len(own), min(own)[1])
        assert r["text_sha256"] == hashlib.sha256(bare(texts[r["doc_id"]]).encode()).hexdigest()
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.drop_copies(none).count() == exact_copies.label_copies(none).count() == 0


def test_mix_reaches_its_targets_and_repeats_exactly(spark, none):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None, "c"][i % 4 if i % 3 else 0]) for i in range(4000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.plan_mix(many).collect()
    assert sorted(map(str, got)) == sorted(map(str, source_mix.plan_mix(many).collect()))
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    source = {i: s for i, _, s in rows}
    words, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        s = source[r["doc_id"]]
        words[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    level = {s: target[s] / weights[s] for s in words if target[s] < 2 * words[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert all(abs(taken[s] - target[s]) <= 7 for s in words)
    assert source_mix.take_mix(many).count() == sum(r["taken"] // r["size"] for r in got)
    assert source_mix.plan_mix(none).count() == source_mix.take_mix(none).count() == 0


def test_near_copies_match_brute_force(spark, none):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        base = [f"g{group}w{rng.randrange(200)}" for _ in range(rng.choice([3, 4, 9, 16, 18, 60, 200]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", base[0].upper()])
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, t) for i, t in enumerate(TEXTS)]
    sets = []
    for _, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    expected = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.link_near_copies(table).collect()}
    assert got == {i: (len(s), e) for (i, _), s, e in zip(rows, sets, expected, strict=True)}
    assert near_copies.drop_near_copies(table, 4, 85).count() == len(set(expected))
    assert near_copies.link_near_copies(none).count() == 0


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_near_copies_within_a_family_of_looser_copies_match_brute_force(spark, n, percent):
    rng = random.Random(8)
    base, rows = [f"b{i}" for i in range(120)], []
    for _ in range(250):
        copy = list(rng.choice([base, rows[-1][1].split() if rows else base]))
        for _ in range(rng.randrange(1, 8)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.choice([0, 1, 1, 2])] = rng.choice([[], ["new"], [f"n{rng.randrange(40)}"]])
        rows.append((len(rows), " ".join(copy if len(copy) > 90 else base)))
    sets = [{tuple(w[i : i + n]) for i in range(len(w) - n + 1)} for w in (t.split() for _, t in rows)]
    expected = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert 20 < len(set(expected)) < 230
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies.link_near_copies(table, n, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(expected))
    if (n, percent) == (near_copies.DROP_WORDS, near_copies.DROP_PERCENT):
        assert {r["doc_id"] for r in near_copies.drop_near_copies(table).collect()} == set(expected)


def test_near_copies_that_share_few_ngram_lists_are_linked(spark):
    texts = [" ".join(f"p{pair}w{i}" for i in range(words)) for pair in range(150) for words in (17, 19)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_copies.link_near_copies(table).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_lists_are_chosen_among_rare_ngrams_first(spark):
    text = " ".join(f"w{i}" for i in range(60))
    grams = next(near_copies.ngram_sets([text], WordHasher(lower=True))).astype(np.int64)
    often = set(grams[::2].tolist())
    common = pd.DataFrame({"gram": grams[::2], "often": 100})
    docs = spark.createDataFrame([(text,)], "text string")
    chosen = {r["key"] for r in near_copies._keys(docs, common, near_copies.WORDS, near_copies.PERCENT).collect()}
    assert chosen and not chosen & often


def test_repeated_passages_match_brute_force(spark, none):
    numbers = lambda a, b: " ".join(map(str, range(a, b)))
    texts = [*TEXTS, numbers(0, 100), "q " + numbers(20, 60) + " q", numbers(70, 104), "x y " * 40, numbers(200, 260) + " z " + numbers(210, 250)]
    rng = random.Random(5)
    for _ in range(150):
        first = rng.randrange(1000, 2000)
        texts.append(f"{rng.random()} {numbers(first, first + rng.randrange(20, 400))} {rng.choice(['', 'b ' * rng.randrange(60), numbers(1200, 1234)])}")
    texts += texts[-3:]
    words = [WORD.findall(t or "") for t in texts]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    table = spark.createDataFrame([(i, t, i, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, span int, key string")
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(table).collect()}
    for i, w in enumerate(words):
        gone = {j for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for j in range(s, s + 35)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_repeated_rows_lose_what_they_share(spark):
    text = " ".join(map(str, range(50)))
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text[:60])], "doc_id int, text string"))
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got.collect()) == [(0, 50, 50), (1, 50, 50), (1, 50, 50), (2, len(text[:60].split()) + 1, 0)]


def test_equal_passages_share_their_inner_high_symbols():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 2**63, 3000).astype(np.uint64)
    inner = []
    for before in (7, 400):
        words = np.concatenate([rng.integers(0, 2**63, before).astype(np.uint64), passage])
        name, start = repeated_passages.high_symbols(words, np.zeros(len(words), int))
        inner.append(set(zip(name.tolist(), (start - before).tolist())))
    assert len(inner[0] & inner[1]) > 0.8 * 3000 / 25 and len(inner[0]) < 3000 / 10


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, none):
    import tiktoken

    ranks = byte_pairs.default_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = dict(pairs(docs))
    for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect():
        assert r["ids"] == library.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]
    rng, classes = random.Random(1), byte_pairs.codepoint_classes()
    pieces = ["".join(rng.choices(" aethlnrs1é漢'😀", k=rng.randrange(64))) for _ in range(3000)]
    together = byte_pairs.merge_all([p.encode() for p in pieces], ranks, byte_pairs.mergeable_pairs(ranks))
    assert [np.frombuffer(ids, np.int32).tolist() for ids in together] == [byte_pairs.merge(p.encode(), ranks) if p else [] for p in pieces]
    for _ in range(3000):
        text = "".join(rng.choice(["'", "s", "ll", "re", " ", "\n", "a", "É", "1", "!", "\xa0", "漢"]) for _ in range(rng.randrange(12)))
        cuts = byte_pairs.piece_starts(text, classes)
        ids = [i for a, b in zip(cuts, cuts[1:], strict=False) for i in byte_pairs.merge(text[a:b].encode(), ranks)]
        assert ids == library.encode_ordinary(text)
    assert byte_pairs.encode(none, ranks).count() == 0


def test_piece_counts_equal_the_library(docs, none):
    from tokenizers import Tokenizer, models, pre_tokenizers

    scores = piece_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], piece_counts.MODEL_FILE))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    texts = dict(pairs(docs))
    for r in piece_counts.count_pieces(docs, scores).collect():
        assert r["n_tokens"] == len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
    assert piece_counts.count_pieces(none, scores).count() == 0


def test_token_files_round_trip(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    library.encode_special_tokens = True
    special = docs.where("doc_id = 3").withColumns({"doc_id": F.lit(100), "text": F.lit("an <|endoftext|> and<|startoftext|>")})
    docs = docs.union(special)
    back = token_files.write_and_read(docs, library, 2, str(tmp_path / "tokens")).collect()
    texts, start = dict(pairs(docs)), 0
    assert len(back) == docs.count()
    for r in sorted(back, key=lambda r: r["start"]):
        ids = [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.write_and_read(none, library, 2, str(tmp_path / "empty")).count() == 0


def test_words_that_differ_in_case_or_marks_are_encoded_once():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    known = token_files._Words(library)
    text = "Tree tree, TREE. (tree) tree... tree,"
    assert next(known.encode(pd.Series([text]))) == np.array(library.encode(text, add_special_tokens=False).ids, np.uint16).tobytes()
    assert set(known) == {b"tree", b",", b".", b"(tree)", b"..."}


def test_repeated_words_are_looked_up_once():
    from tokenizers import Tokenizer

    looked_up = []

    class Words(token_files._Words):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts = ["tree \xe9t\xe9 Tree\n" * 100, None, "\xe9t\xe9 tree " * 100]
    got = list(Words(library).encode(pd.Series(texts)))
    assert got == [np.array(library.encode(t or "", add_special_tokens=False).ids, np.uint16).tobytes() for t in texts]
    assert sorted(filter(None, looked_up)) == [b"tree", "\xe9t\xe9".encode()]


def test_letters_and_marks_in_any_order_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    rng = random.Random(4)
    parts = [*token_files._SMALL, *".,;-_'()", "'s", "\xc9", "\u030c", "\xd7", "\xb5", "7", "the", " ", " ", "\n"]  # made-up text
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(500)]
    got = list(token_files._Words(library).encode(pd.Series(texts)))
    assert got == [np.array(library.encode(t, add_special_tokens=False).ids, np.uint16).tobytes() for t in texts]


@pytest.mark.parametrize("own", [None, "whole", "added"])
def test_words_equal_the_library(own):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    if own:  # one that minds case and keeps marks, and one with a token of its own
        words = {w: i for i, w in enumerate(["?", "ab", "AB", "ab,", "x", ",", "ab.", "."])}
        library = Tokenizer(models.WordLevel(words, unk_token="?"))
        library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        if own == "added":
            library.normalizer, library.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
            library.add_tokens(["ab."])
    else:
        library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    # Letters with accents of their own, some of which join only letters in lower case, and marks in odd places; made up.
    texts = ["J\u030c j\u030c, H\u0331. T\u0308 E\u0301", "AB ab, ab. AB. x", "Don't, 'tis 's. it's, I'LL ''s rock'n'roll", "a_b c... (d). e1, 12.5 \x00f. g\x1cH", *filter(None, TEXTS)]
    got = list(token_files._Words(library).encode(pd.Series(texts)))
    assert got == [np.array(library.encode(t, add_special_tokens=False).ids, np.uint16).tobytes() for t in texts]


def test_coded_blocks_are_smaller_than_their_ids():
    ids = np.minimum(np.random.default_rng(3).zipf(1.2, 100_000), 65535).astype(np.uint16)
    blocks = token_files.encode_blocks(ids)
    assert sum(map(len, blocks)) < 0.6 * ids.nbytes
    assert (token_files.decode_blocks(blocks, len(ids)) == ids).all()


@pytest.mark.parametrize("ids", [[], [7], [65535] * 5000, list(range(0, 65536, 3)), [0, 1] * 3000])
def test_coded_blocks_decode_to_the_same_ids(ids):
    ids = np.array(ids, np.uint16)
    assert (token_files.decode_blocks(token_files.encode_blocks(ids), len(ids)) == ids).all()


def test_code_lengths_equal_a_plain_coder(spark, monkeypatch):
    monkeypatch.setattr(language_id, "CHUNK", 50)  # so that texts are looked up in several parts
    rng = random.Random(5)
    texts = [(lang, " ".join(rng.choice(words) for _ in range(120))) for lang, words in (("a", ["the", "then", "été"]), ("b", ["der", "the", "漢字"])) for _ in range(3)]
    texts += [texts[0], ("a", ""), ("b", "x")]
    model = language_id.CodeLengths(language_id.count_strings(spark.createDataFrame(texts, "lang string, text string")).toPandas())
    trees = {lang: collections.defaultdict(collections.Counter) for lang in "ab"}
    for lang, text in texts:
        data = text.encode()
        for i, byte in enumerate(data):
            for depth in range(min(i, language_id.ORDER) + 1):
                trees[lang][data[i - depth : i]][byte] += 1

    def plain(tree, data):
        bits = 0.0
        for i, byte in enumerate([*data, None]):
            for depth in range(min(i, language_id.ORDER), -1, -1):
                follow = tree.get(data[i - depth : i], {})
                total, kinds = sum(follow.values()), len(follow)
                if not total or depth > 1 and total < language_id.SEEN:
                    continue
                if byte in follow:
                    bits -= math.log2(follow[byte] / (total + kinds))
                    break
                bits -= math.log2(kinds / (total + kinds))
            else:
                bits += 8 if byte is not None else 0
        return bits

    for text in ("", "t", "the then", texts[0][1], texts[4][1] + " zebra", "漢 été" * 40, "\0\0q"):
        data = text.encode()
        assert model.of(np.frombuffer(data, np.uint8)) == pytest.approx([plain(trees[lang], data) for lang in "ab"], abs=1e-2)


def test_language_is_learned_from_other_documents(spark, docs, none):
    rng = random.Random(5)
    letters = {"xx": "abcde", "yy": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(9)), k) for i in range(300) for k in [rng.choice("xy") * 2]]
    rows += [(400, None, "xx"), (401, "123 !", "yy"), (402, "", None)]
    got = {r["doc_id"]: r for r in language_id.label_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    for i, text, lang in rows:
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= got[i]["score"] <= 1
        assert got[i]["lang_pred"] == (lang if re.search("[a-z]", text or "") else "und")
    kept = language_id.keep_known_languages(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert language_id.label_languages(none).count() == 0


def test_private_data_and_terms_that_disclose_it(spark, docs, none):
    rows = {r["doc_id"]: r for r in private_data.span_report(docs).collect()}
    assert rows[15]["spans"] == "email:5:24,phone:31:48"
    assert rows[16]["spans"] == "ip:25:33,card:0:19" and rows[0]["spans"] == ""
    texts = [f"{a} zorblax owner ann@example.com {b} the end" for a, b in ("ab", "cd", "ef", "gh")] + ["the owner of the end"] * 9
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in private_data.sanitise(table).collect()}
    assert found[0] == "a [term] owner [email] b the end" and found[5] == texts[5]
    assert private_data.span_report(none).count() == 0


def test_disclosing_terms_are_removed_wherever_they_stand(spark):
    # Made up for the test: a project name beside an address in six texts, far from it in one, without it in three.
    texts = [f"{a} zorblax owner ann@example.com {b} the end" for a, b in ("ab", "cd", "ef", "gh", "ij", "kl")]
    texts[0] += " of" * 20 + " Zorblax."
    texts += ["we met about (Zorblax) and zorblax again", "zorblax", "no value, but zorblax"] + ["the owner of the end"] * 9
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in private_data.sanitise(table).collect()}
    assert found[0] == "a [term] owner [email] b the end" + " of" * 20 + " [term]"
    assert [found[i] for i in (6, 7, 8)] == ["we met about [term] and [term] again", "[term]", "no value, but [term]"]
    assert found[9] == texts[9]


def test_neighbours_find_nearly_all_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).round(3)
    x[:200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(dict)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        got[r["query_id"]][r["rank"]] = r["vec_id"]
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        assert sorted(found) == list(range(1, 21))
        hits += len(set(found.values()) & set(np.lexsort((np.arange(3000), -score))[:20].tolist()))
    assert hits / (20 * len(got)) >= 0.9
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_a_walk_goes_on_until_nothing_near_is_left(spark):
    chain = spark.range(12).selectExpr("id AS u", "id + 1 AS v")
    packed = spark.createDataFrame([(i, bytes(8)) for i in range(13)], "node long, vec binary")
    starts = packed.where("node = 0").withColumnRenamed("node", "q")
    assert sorted(r["node"] for r in neighbours.walk(starts, chain, packed).collect()) == list(range(13))


@pytest.mark.parametrize("scale", [1e6, 1e-10])
def test_neighbours_of_vectors_of_any_scale(spark, scale):
    x = np.random.default_rng(3).normal(size=(600, 8)) * scale
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id = 7"), 5).orderBy("rank").collect()
    score = x @ x[7]
    score[7] = -np.inf
    assert [r["vec_id"] for r in got] == np.argsort(-score)[:5].tolist()
