"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from optionframe.llm import spelling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a[:i] + (a[i + 1 :] if len(a) == len(b) else a[i:]) == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(texts):
    runs = Counter(run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variants(spark, texts):
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n long")
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(found) == len(set(found))
    return set(found)


# Misspellings made up for the tests.
TEXTS = ["separate " * 40 + "seperate " * 12 + "seprate " * 4 + "Separates, SEPARATE; separat3 " * 3,
         "Über über übers ÜBERS " * 3 + "aaaaa aaaaaa aaaab baaaa " * 5, None, "", "1 2 -", "a" * 3000 + " " + "a" * 2999 + "b",
         "a" * 3000 + " " + "a" * 2999 + "b", "a" * 3000 + " " + "a" * 2999 + "b"]


def test_forms_roots_and_counts(spark):
    assert variants(spark, TEXTS) == expected(TEXTS)


@pytest.mark.parametrize("block", [40, 1 << 17])
def test_many_words_in_a_tile(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)
    draw = random.Random(5)
    words = ["".join(draw.choice("abç") for _ in range(draw.choice([5, 6, 7]))) for _ in range(1500)]
    texts = [" ".join(words[i::10]) for i in range(10)]
    assert variants(spark, texts) == expected(texts)


def test_no_documents(no_docs):
    assert spelling.spelling_variants(no_docs).collect() == []
