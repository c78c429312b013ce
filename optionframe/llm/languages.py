"""Language of whole texts: known words first, then shorter and shorter letter groups.

A known word counts with its log frequency in each language.  A word that is
not known is covered by the longest known letter groups at each of its
letters, from `LONGEST` letters down to one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optionframe.llm.bytepairs import Memo, stretches
from optionframe.llm.letters import WORD

#: Documents of each language that a model is fitted on, and its words of each language, at most about.
SAMPLE = 2000
WORDS = 30_000
LONGEST = 5
UNKNOWN = "und"



def learn_languages(docs: DataFrame, sample: int = SAMPLE, words: int = WORDS) -> LanguageModel:
    """Fit a model on about `sample` documents of each value of `lang`; rows without text or lang are left out.

    What reaches the driver is at most `words` words with their counts for each language.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().withColumn("share", sample / F.col("count")).select("lang", "share")
    drawn = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    counts = (drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
              .groupBy("lang", "word").count())
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    kept = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= words)
    return LanguageModel([(r["lang"], r["word"], r["count"]) for r in kept.select("lang", "word", "count").collect()])


class LanguageModel:
    """Log frequencies of words and letter groups for each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        index = {lang: i for i, lang in enumerate(self.languages)}
        words: dict = defaultdict(lambda: [0] * len(index))
        groups: dict = defaultdict(lambda: [0] * len(index))
        for lang, word, n in counts:
            words[word][index[lang]] += n
            for group, times in Counter(_groups(word)).items():
                groups[group][index[lang]] += n * times
        self.words = _log_shares({w: c for w, c in words.items() if sum(c) > 1}, len(index))
        # A group of n letters counts for each of its letters, so each time for one part in n.
        self.groups = {g: tuple(share / len(g) for share in shares) for g, shares in
                       _log_shares({g: c for g, c in groups.items() if sum(c) > 2}, len(index)).items()}
        self.none = (0.0,) * len(index)

    def score(self, word: str) -> tuple[float, ...]:
        """Log frequency of a word in each language, up to a constant."""
        if (known := self.words.get(word)) is not None:
            return known
        padded, find, found = f" {word} ", self.groups.get, []
        for i in range(len(padded)):
            for end in range(min(i + LONGEST, len(padded)), i, -1):
                if (shares := find(padded[i:end])) is not None:
                    found.append(shares)
                    break
        return tuple(map(sum, zip(*found, strict=True))) if found else self.none


def _groups(word: str) -> Iterator[str]:
    padded = f" {word} "
    return (padded[i : i + n] for n in range(1, LONGEST + 1) for i in range(len(padded) - n + 1))


def _log_shares(counts: dict[str, list[int]], n: int) -> dict[str, tuple[float, ...]]:
    totals = [sum(c[i] for c in counts.values()) + 0.1 * len(counts) for i in range(n)]
    return {key: tuple(math.log((c[i] + 0.1) / totals[i]) for i in range(n)) for key, c in counts.items()}


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole text.

    Reads `doc_id` and `text`; returns doc_id, lang_pred and score (the language's share of
    the likelihood, 0 to 1).  A text that is null or has no letter gets `und` with score 0,
    and so does every text if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rows: list = []
        table = np.zeros((1 << 20, len(model.languages)), dtype=np.float32)

        def row(stretch: str) -> int:
            """Place in `table` of a stretch's summed scores; 0 for a stretch without letters."""
            words = WORD.findall(stretch.lower())
            if not words:
                return 0
            rows.append(None)
            scores = [word_scores[w] for w in words]
            table[len(rows)] = scores[0] if len(scores) == 1 else tuple(map(sum, zip(*scores, strict=True)))
            return len(rows)

        word_scores = Memo(model.score)
        known = Memo(row)
        for batch in batches:
            found = []
            for text in batch.column("text"):
                total, letters = np.zeros(len(model.languages)), False
                for block in stretches(text.as_py() or ""):
                    if len(rows) + len(block) >= len(table):
                        rows.clear()
                        known.clear()
                        known.old = {}
                    places = np.fromiter(map(known.__getitem__, block), dtype=np.int64, count=len(block))
                    letters = letters or bool(places.any())
                    total += table[places].sum(axis=0, dtype=np.float64)
                if letters and len(total):
                    best = int(total.argmax())
                    found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
                else:
                    found.append((UNKNOWN, 0.0))
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
