"""Cases that corpus operators once got wrong: ordinary text near endpoints, clashing columns, shared ids, block edges."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from optionframe.llm import bytepairs, minhash, secrets, toxicity
from optionframe.llm.letters import WORD


def test_ordinary_words_near_an_endpoint_are_no_secrets(spark):
    # The credential is made up for the test.
    texts = ["see https://host.example/api/ for internationalization of docs/guides/install/linux and Docs/Guide2/Installing/Linux",
             "https://host.example/api/ Zk3+/aB9xQaB9xQaB9xQaB9xQ"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = {r.doc_id: (r.text, r.secrets) for r in secrets.redact(docs).collect()}
    assert got == {0: (texts[0], "mine"), 1: ("https://host.example/api/ [secret]", "mine")}


def test_numbers_are_no_letters():
    assert WORD.findall("½ ² ③ Ⅳ aé1b_c 一二") == ["aé", "b", "c", "一二"]


def test_quotation_reaches_across_blocks(monkeypatch):
    lexicon = toxicity.Lexicon({"badterm": 0.99}, frozenset())
    trie = toxicity.TermTrie(lexicon)
    known = bytepairs.Memo(lambda stretch: max([trie.weight(w) for w in WORD.findall(stretch.lower())], default=0.0))
    text = "they wrote \"you are a badterm indeed\" and then went on to other things " + "word " * 40
    whole = toxicity.text_toxicity(text, known)
    for size in (5, 20, 33, 60):
        monkeypatch.setattr(bytepairs, "BLOCK_CHARS", size)
        assert toxicity.text_toxicity(text, known) == whole < 0.5


def test_an_id_with_two_texts_and_a_clashing_column(spark):
    copy, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    rows = [(1, copy, "a"), (2, copy, "b"), (2, other, "c"), (3, "", "d"), (4, None, "e")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, _id string"), "")
    got = {(r.doc_id, r._id) for r in kept.collect()}
    assert len(got) == 4 and {(2, "c"), (3, "d"), (4, "e")} < got


def test_a_large_group_needs_few_comparisons(spark, monkeypatch):
    """Near copies of one text are compared with its central copy, not with each other."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    rows = [(i, " ".join(w if draw.random() > 0.005 else "x" for w in base) + f" end{i}") for i in range(400)]
    compared = []
    confirm = minhash._confirmed
    monkeypatch.setattr(minhash, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(compared) < 3 * len(rows)


def test_the_whole_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    ids = corpus_pipeline.run(spark, sf_small)
    assert ids.count() > 0 and set(docs.columns) - {"text"} <= set(ids.columns)
    assert ids.join(docs, "doc_id", "left_anti").isEmpty()
    assert ids.where(F.col("doc_id").isNull()).isEmpty()
