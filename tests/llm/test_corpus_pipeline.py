"""The whole pipeline on odd rows, made up for the test."""

import hashlib

import pytest

import corpus_pipeline
from estuary.llm import byte_pairs

ENGLISH = "the quick brown fox jumps over the lazy dog while the other dogs look at it from behind the old garden fence"
FRENCH = "le renard brun saute par dessus le chien qui dort pendant que les autres chiens le regardent de la maison"


@pytest.fixture
def folder(spark, tmp_path):
    texts = [(f"{ENGLISH} {i} {ENGLISH[i:]}", "en") for i in range(0, 90, 3)] + [(f"{FRENCH} {i} {FRENCH[i:]}", "fr") for i in range(0, 90, 3)]
    texts += [(texts[0][0].replace(" ", "  "), "en"), texts[1], (f"{ENGLISH} x " * 3000, None), (None, "en"), ("", "fr"), ("12 34 !", None)]
    rows = [(i, text, lang, ["a", None, "b"][i % 3], i, "kept") for i, (text, lang) in enumerate(texts)]
    rows += [rows[5], (None, ENGLISH + " without an id", "en", "a", 0, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hash int, component string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_all_stages_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    out = corpus_pipeline.run(spark, folder).collect()
    ranks = byte_pairs.default_ranks()
    tokens = {rank: token for token, rank in ranks.items()}
    assert out and {r["doc_id"] for r in out} <= {i for i, t in texts.items() if t and any(c.isalpha() for c in t)}
    for r in out:
        assert b"".join(tokens[i] for i in r["ids"]).decode() == texts[r["doc_id"]]
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.where("false"), folder).count() == 0
