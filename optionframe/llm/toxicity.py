"""Toxicity of whole texts by a learned lexicon that also catches misspelled terms.

Terms are words, and beginnings of words, that mark toxic documents among the
labelled ones.  They are kept in a trie, and a word is run against it with the
automaton that accepts at most one edit.  Each hit is weighed by its context:
a term inside quotation marks counts for little, as texts that quote abuse are
not abusive.
"""

from __future__ import annotations


import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionframe.llm.bytepairs import Memo, stretches
from optionframe.llm.letters import WORD

#: Labelled documents of each class that the lexicon is learned from, at most about.
SAMPLE = 4000
MAX_TERMS = 2000
MIN_EVIDENCE = 14.0
BEGINNINGS = (4, 5, 6)
#: Words on either side of a term in which quotation marks are looked for.
CONTEXT = 12
QUOTED = 0.3
MISSPELLED = 0.9

_OPENING, _CLOSING = tuple("\"“„«‘"), re.compile("[\"”“»’][^\\w]*$")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> DataFrame:
    """Texts with their toxic label (0 or 1): about `per_class` documents of each, the same in every run.

    A document with several labels counts as toxic if one says so.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / max(1, sizes.get(1, 0))).otherwise(per_class / max(1, sizes.get(0, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


class Lexicon(NamedTuple):
    #: Terms with the share of toxic texts among their occurrences; one that ends in * stands for all words that begin so.
    terms: dict[str, float]
    #: Words of clean texts that are one edit from a term and so are no misspellings of it.
    ordinary: frozenset[str]


def learn_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """The terms that mark toxic texts in a sample of labelled ones (text, toxic).

    An occurrence counts once for each different word before it, so that many
    copies of one text don't turn its words into terms.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    after = (sample.select("toxic", words.alias("words"))
             .select("toxic", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("w"))
             .where("w.word is not null").select("toxic", "w.word", "w.before").distinct())
    begins = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS]
    seen = after.select("toxic", "before", F.explode(F.array_compact(F.array("word", *begins))).alias("term")).distinct()
    counts = seen.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).checkpoint()
    total = after.agg(F.sum("toxic").alias("all_toxic"), F.count_if(F.col("toxic") == 0).alias("all_clean"))
    expected = (F.col("all_toxic") + 1) / (F.col("all_toxic") + F.col("all_clean") + 2)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = (F.col("toxic") * F.log(share / expected)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - expected))).otherwise(0.0))
    best = (counts.where("toxic >= 3").crossJoin(F.broadcast(total)).withColumn("gain", gain)
            .where((share > F.when(F.col("term").endswith("*"), 0.97).otherwise(0.8)) & (F.col("gain") >= MIN_EVIDENCE))
            .orderBy(F.desc("gain"), "term").limit(max_terms))
    terms = {r["term"]: (r["toxic"] + 0.5) / (r["toxic"] + r["clean"] + 1) for r in best.collect()}

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TermTrie(Lexicon(terms, frozenset()))
        for batch in batches:
            found = [w for w in batch.column("term").to_pylist() if w not in terms and trie.weight(w)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["term"])

    clean = counts.where("clean > 0 and not endswith(term, '*')").select("term")
    return Lexicon(terms, frozenset(r["term"] for r in clean.mapInArrow(near, "term string").collect()))


class TermTrie:
    """Finds the lexicon term nearest to a word, within one edit for terms of five letters or more."""

    def __init__(self, lexicon: Lexicon):
        terms, self.ordinary = lexicon
        self.root: dict = {}
        for term, weight in terms.items():
            node = self.root
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            key = "*" if term.endswith("*") else "$"
            node[key] = max(weight, node.get(key, 0.0))
        # One edit leaves the first or the second half of a term as it is.
        whole = [t for t in terms if not t.endswith("*") and len(t) >= 5]
        self.fronts = {t[: len(t) // 2] for t in whole}
        self.backs = {t[len(t) // 2 :] for t in whole}
        self.front_sizes, self.back_sizes = sorted(set(map(len, self.fronts))), sorted(set(map(len, self.backs)))

    def weight(self, word: str) -> float:
        """The weight of the term that the word is, 0 if it is none."""
        exact = self._exact(self.root, word, 0)
        if exact or len(word) < 4 or word in self.ordinary or not (any(word[:n] in self.fronts for n in self.front_sizes)
                                          or any(word[-n:] in self.backs for n in self.back_sizes)):
            return exact
        return MISSPELLED * self._one_edit(self.root, word, 0)

    def _exact(self, node: dict, word: str, at: int, begun: bool = True) -> float:
        best = 0.0
        while True:
            if begun:
                best = max(best, node.get("*", 0.0))
            if at == len(word):
                return max(best, node.get("$", 0.0))
            if word[at] not in node:
                return best
            node, at = node[word[at]], at + 1

    def _one_edit(self, node: dict, word: str, at: int) -> float:
        """States of the automaton: no edit so far up to `at`; each way to spend the edit leads to an exact rest."""
        best = 0.0
        while True:
            if at < len(word):
                best = max(best, self._end(node, word, at + 1))  # a letter too many
            for letter, child in node.items():
                if letter not in "*$":
                    best = max(best, self._end(child, word, at))  # a letter missing
                    if at < len(word):
                        best = max(best, self._end(child, word, at + 1))  # another letter
            if at == len(word) or word[at] not in node:
                return best
            node, at = node[word[at]], at + 1

    def _end(self, node: dict, word: str, at: int) -> float:
        return self._exact(node, word, at, begun=False)


def is_quoted(words: list[str], at: int) -> bool:
    """Whether a word stands between an opening and a closing quotation mark within the context window."""
    before = words[max(0, at - CONTEXT) : at + 1]
    opened = next((i for i in range(len(before) - 1, -1, -1) if before[i].lstrip("([ \n\t").startswith(_OPENING)), None)
    if opened is None or any(_CLOSING.search(w) for w in before[opened:-1]):
        return False
    return any(_CLOSING.search(w) for w in words[at : at + CONTEXT])


def text_toxicity(text: str, known: Memo) -> float:
    """The chance that one of a text's terms is meant as abuse; `known` gives the weight of the term in a stretch."""
    clean = 1.0
    for before, block, after in _with_context(text):
        weights = [known[stretch] for stretch in block]
        if any(weights):
            around = [s.strip() for s in (*before, *block, *after)]
            for i in (i for i, w in enumerate(weights) if w):
                at = len(before) + i
                context = around[max(0, at - CONTEXT) : at + CONTEXT]
                clean *= 1 - weights[i] * (QUOTED if is_quoted(context, min(at, CONTEXT)) else 1)
    return min(1.0, max(0.0, 1 - clean))


def _with_context(text: str) -> Iterator[tuple[list[str], list[str], list[str]]]:
    """The text's stretches block by block, each block with up to `CONTEXT` stretches before and after it."""
    before, block = [], []
    for following in stretches(text):
        if len(block) >= CONTEXT and len(following) >= CONTEXT:
            yield before, block, following[:CONTEXT]
            before, block = block[-CONTEXT:], following
        else:
            block = [*block, *following]
    yield before, block, []


def toxicity_of(text: str, lexicon: Lexicon) -> Column:
    """Score the whole text in a column from 0 to 1; a null or empty text scores 0.

    The lexicon holds at most `MAX_TERMS` terms and travels with the job.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = TermTrie(lexicon)
        known = Memo(lambda stretch: max([trie.weight(w) for w in WORD.findall(stretch.lower())], default=0.0))
        for texts in batches:
            yield pd.Series([text_toxicity(t or "", known) for t in texts], dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.5 on) of each row."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxicity_of("text", lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def fold(doc_id: Column, folds: int) -> Column:
    """The part of the data a document belongs to, from its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))
