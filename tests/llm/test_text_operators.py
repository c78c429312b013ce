"""Operators on documents against plain Python or the libraries they agree with."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from optionframe.llm import byte_bpe, languages, minhash, mixing, secrets, suffix_tree, token_counts, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall((text or "").encode().lower())


def _brute_components(rows, percent=75):
    sets = []
    for _, text in rows:
        words = _words(text)
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return Counter((row[0], len(s), least[g]) for row, s, g in zip(rows, sets, group))


def test_near_duplicates_equal_all_pairs(odd_docs, no_docs):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    got = minhash.near_duplicates(odd_docs)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == _brute_components(rows)
    assert minhash.near_duplicates(no_docs).count() == 0


def test_loose_copies_of_one_text_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(120)]
    rows = [(i, " ".join(w if rng.random() > 0.006 * (i % 8) else f"x{rng.random()}" for w in base)) for i in range(150)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == _brute_components(rows)


def test_one_of_each_group_stays_when_copies_have_no_ids(spark):
    rows = [(None, "a b c d e f g")] * 3 + [(7, "h i j k l m n"), (None, "h i j k l m n"), (9, "h i j k l m n"), (None, ""), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, "a b c d e f g"), (7, "h i j k l m n"), (None, ""), (None, None)])


def test_encoding_equals_the_library_and_decodes_to_the_text(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    codec = byte_bpe.Codec(byte_bpe.read_ranks(path))
    for row in byte_bpe.encode_documents(odd_docs, path).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert codec.decode(row.token_ids) == (row.text or "").encode()
    digests = byte_bpe.digest_documents(odd_docs, path).where("doc_id = 5").first()
    assert digests.n_tokens == 0 and digests.ids_sha256.startswith("e3b0c442")


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = [f"key{i}".encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.find(k) for k in keys) == list(range(len(keys)))
    assert all(table.find(f"other{i}".encode()) is None for i in range(1000))


def test_token_counts_equal_the_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    special = spark.createDataFrame([(20, "a<|endoftext|> b<|endoftext|>")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(special)
    got = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert got == Counter((r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())


def test_word_count_scores_and_held_out_texts(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    taught = lambda i: i is not None and i % 2 == 1
    counts = Counter(w for r in rows if taught(r.doc_id) for w in [*_words(r.text), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter((r.doc_id, sum(counts[w] > 0 for w in tokens), round(sum(
        math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens), 4))
        for r in rows for tokens in [[*_words(r.text), b"\n"]])
    got = suffix_tree.score_texts(odd_docs, F.col("doc_id") % 2 == 1).collect()
    assert Counter((r.doc_id, r.n_known, round(r.base_score, 4)) for r in got) == expected
    assert all(r.train_tokens == total and r.score < 0 and math.isfinite(r.score) for r in got)
    assert suffix_tree.score_texts(no_docs, F.lit(True)).count() == 0


def test_contexts_stay_known_however_large_the_corpus(spark):
    # Words made up for the test: "qzvk" goes on in 100 ways, among two million other words.
    texts = ["lorem ipsum " * 100_000] * 10 + [" ".join(f"qzvk{i}" for i in range(100))]
    rows = [(i, text) for i, text in enumerate(texts)] + [(100, "qzvkm"), (101, "kvzqm")]
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 3


def test_contexts_count_below_a_shorter_one_that_tells_nothing(spark):
    # Each letter mostly repeats the one two places before; the letter just before it tells nothing.
    rng = random.Random(5)

    def text(n):
        letters = [0, 1]
        while len(letters) < n:
            letters.append(letters[-2] ^ (rng.random() < 0.05))
        return "".join("ab"[x] for x in letters)

    docs = spark.createDataFrame([(i, text(20_000)) for i in range(11)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 10).collect()}
    assert got[10] / 20_000 > -0.15


def test_words_in_a_known_order_are_foretold(spark):
    # Words made up for the test, always in one order; each alone is one word in forty.
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, text) for i in range(200)] + [(200, text), (201, " ".join(reversed(text.split())))], "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 200).collect()}
    assert got[200] > -1 and got[201] < -64


def test_scores_do_not_depend_on_which_entries_every_task_holds(spark, monkeypatch):
    # Words made up for the test: the first ten make up most of the texts.
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(500 * rng.random() ** 6)}" for _ in range(400))) for i in range(60)], "doc_id long, text string")
    counts = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    model = counts.select(F.xxhash64("word").alias("key"), F.col("n").cast("double").alias("value"), "n")
    scores = []
    for most in (1 << 21, 40, 0):
        monkeypatch.setattr(suffix_tree, "SHARED_ENTRIES", most)
        shared, others = suffix_tree._shared_and_other(model)
        left = [r.value for r in others.collect()]
        assert shared.num_rows <= most and shared.num_rows + len(left) == counts.count()
        assert not left or not shared.num_rows or min(shared.column("value").to_pylist()) > max(left)
        scores.append(sorted((r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in suffix_tree.score_texts(docs, F.col("doc_id") < 50).collect()))
    assert scores[0] == scores[1] == scores[2]


def test_mix_reaches_targets_and_repeats(spark, odd_docs):
    rows = [(i, "word " * (1 + i % 9), f"s{min(i % 7, 3)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert got.equals(mixing.mix_sources(docs).toPandas())
    assert (got.taken <= 2 * got["size"]).all()
    by_source = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), words=("source_size", "first"))
    assert ((by_source.taken - by_source.target).abs() <= 9).all() and (by_source.target <= 2 * by_source.words).all()
    assert abs(by_source.target.sum() - 1.5 * by_source.words.sum()) < 1e-6
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()


def test_secrets_equal_plain_patterns_and_link_parts(spark):
    # Credentials made up for the test.
    bare = "Zk3" + "aB9xQ" * 7
    texts = ["ü password = 'abcdefghijkl' token:short", "AKIA" + "Z9" * 8 + f" then {bare} end", f"only {bare} here",
             "deadbeef00112233 API_KEY=\"0123456789abcdef0123\"", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.secret_report(docs).collect()}
    assert got == {0: "assign:2:26", 1: f"access:0:20,linked:26:{26 + len(bare)}", 2: "",
                   3: "hex:0:16,assign:17:47,hex:26:46".replace("17:47", "17:46"), 4: "", 5: ""}
    assert secrets.redact(docs).where("doc_id = 1").first().text == "[secret] then [secret] end"


def test_secrets_right_after_an_equals_sign_are_linked(spark):
    # Credentials made up for the test.
    access, secret = "AKIA" + "Z9" * 8, "Zk3+/" + "aB9xQ" * 7
    texts = [f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={secret}\n",
             f"export AWS_SECRET_ACCESS_KEY={secret}== AWS_ENDPOINT=s3.amazonaws.com", f"SIGNATURE={secret}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.secret_report(docs).collect()}
    assert got == {0: "access:18:38,linked:61:101", 1: "linked:29:71", 2: ""}
    redacted = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert redacted == {0: "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n",
                        1: "export AWS_SECRET_ACCESS_KEY=[secret] AWS_ENDPOINT=s3.amazonaws.com", 2: texts[2]}


def test_a_single_secret_is_found_without_ansi_mode(spark):
    # A password made up for the test.
    docs = spark.createDataFrame([(1, "password=abcdefghijkl")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert secrets.secret_report(docs).first().spans == "assign:0:21"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_toxicity_finds_misspelled_terms_and_spares_quotes(spark):
    lexicon = toxicity.Lexicon({"worthless": 0.99, "vequ*": 0.99}, frozenset({"worthiess"}))
    texts = ["you wortless thing", "they said “you worthless thing” and left", "worthiess", "", None, "Vequria!", "fine words " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert got == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0}


def test_languages_of_held_out_texts(spark, sf_mid, no_docs, odd_docs):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = languages.learn_languages(docs.where("doc_id % 4 <> 2"))
    got = languages.predict_languages(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    odd = {r.doc_id: r.lang_pred for r in languages.predict_languages(odd_docs, model).collect()}
    assert odd[5] == odd[6] == odd[7] == "und"
    assert languages.predict_languages(odd_docs, languages.learn_languages(no_docs)).where("lang_pred <> 'und'").count() == 0
