"""Groups of spelling variants: words that differ by one letter, led by the more frequent spelling.

Two words differ by a single inserted, deleted or replaced code point exactly when
their common prefix and common suffix together reach the longer length minus one.  So one of
the two covers half of the longer word, and words are compared only within a tile:
those that share their first or their last half.  A task lays the words of a tile
out as a padded matrix of code points and measures all its pairs at once, column by column.
Large tiles are cut into blocks, and every pair of blocks is a tile of its own.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.llm.hot_groups import join_groups
from optionframe.llm.stored import stored

#: Letters are A-Z, a-z and U+00C0 to U+00FF, so each fits into one byte of Latin-1.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Code points in a block of a tile, and words up to which small tiles share a matrix.
BLOCK_LETTERS = 1 << 17
SHARED_WORDS = 64
#: Pairs measured at once.
STRIP = 1 << 20


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, lead: int = 2) -> DataFrame:
    """Count the words of all texts and name the form that each is a variant of.

    Reads `text`; other columns are ignored.  Words are maximal runs of letters with A-Z
    lower-cased, of at least `least_length` code points and `least_count` occurrences.
    Returns one row per word: word, form (the near word with the largest count, ties to the
    smallest in code-point order, if it occurs at least `lead` times as often; else null), root (the
    end of the chain of forms, the word itself if it has none), n (occurrences), n_near (near words) and
    form_n (occurrences of the form).  Null, empty and letterless texts have no words; an
    empty table gives an empty result; repeated rows count again.
    """
    words = count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    near = near_words(words)
    formed = (words.join(near, "word", "left")
              .withColumn("leads", F.col("best.n") >= lead * F.col("n"))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(F.col("leads"), F.col("best.word")).alias("form"),
                      F.when(F.col("leads"), F.col("best.n")).alias("form_n")).checkpoint())
    roots = chain_ends(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences `n` of every `word` of the texts."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")))


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) with near ones: how many (`n_near`) and the most frequent (`best`)."""
    letters, length = F.encode("word", "ISO-8859-1"), F.length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    rows = (words.select("n", letters.alias("letters"), F.explode(F.array(length, length + 1)).alias("size"))
            .withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("part", F.when(F.col("back"), F.substring("letters", -half, half))
                        .otherwise(F.substring("letters", F.lit(1), half))).checkpoint())
    key = ["size", "back", "part"]
    tiles = (rows.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
             .withColumn("blocks", F.ceil(F.col("members") * F.col("size") / BLOCK_LETTERS).cast("int")).checkpoint())
    block = F.pmod(F.xxhash64("letters"), F.col("blocks")).cast("int")
    placed = (join_groups(rows, tiles, key, "members").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("tile", F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other")))
              .withColumn("cut", F.col("blocks") > 1)
              .withColumn("across", F.col("block") != F.col("other"))
              .select("size", "back", "tile", "cut", "across", "block", "letters", "n"))
    found = (placed.repartition("tile").sortWithinPartitions("size", "back", "tile", "letters")
             .mapInArrow(_near_in_tiles, "letters binary, n_near long, best_n long, best binary"))
    text = lambda c: F.decode(c, "ISO-8859-1")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best")))
    return (found.groupBy("letters").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select(text(F.col("letters")).alias("word"), "n_near",
                    F.struct(text(F.col("b.best")).alias("word"), (-F.col("b.less")).alias("n")).alias("best")))


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow links (word, root) without cycles to their last root, skipping twice as far in each pass."""
    links = links.checkpoint()
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("after"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("after", "root").alias("root")), "chains")


def _near_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each tile; a tile that goes on in the next batch waits for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column("tile").to_numpy()
        if waiting and batch.num_rows:
            tile = np.concatenate([waiting[-1].column("tile").to_numpy()[-1:], tile])
            cuts = np.flatnonzero(tile[1:] != tile[:-1])
        else:
            cuts = np.flatnonzero(tile[1:] != tile[:-1]) + 1
        if len(cuts):
            yield from _compare([*waiting, batch.slice(0, cuts[-1])])
            waiting, batch = [], batch.slice(cuts[-1])
        waiting.append(batch)
    yield from _compare(waiting)


def _compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within whole tiles; small tiles of one size and side share a matrix."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    size, back, tile, cut, across, block, n = (rows.column(c).to_numpy(zero_copy_only=False)
                                               for c in ("size", "back", "tile", "cut", "across", "block", "n"))
    ends = [*(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tile)]
    column = rows.column("letters")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    found = []
    first = 0
    for end in ends:
        alike = end < len(tile) and size[end] == size[first] and back[end] == back[first] and not (cut[first] or cut[end])
        if alike and end - first < SHARED_WORDS:
            continue
        blocks = block[first:end] if across[first] else None
        left, right = _single_edits(data, offsets[first : end + 1], int(size[first]), bool(back[first]), blocks)
        found.append((left + first, right + first))
        first = end
    word, near = (np.concatenate(side) for side in zip(*found))
    if not len(word):
        return
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    best = near[begins]
    yield pa.RecordBatch.from_arrays(
        [column.take(pa.array(word[begins])), pa.array(np.diff([*begins, len(word)])), pa.array(n[best]), column.take(pa.array(best))],
        names=["letters", "n_near", "best_n", "best"])


def _single_edits(data: np.ndarray, offsets: np.ndarray, size: int, back: bool,
                  blocks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (both ways round) of words one edit apart, the longer of them of `size` letters.

    Words that share their first half are found from the front, others only from the
    `back`, so no pair counts twice.  With `blocks`, only pairs of different blocks do.
    """
    lengths = np.diff(offsets)
    column = np.arange(size)[:, None]
    from_start = np.where(column < lengths, data[np.minimum(offsets[:-1] + column, len(data) - 1)], 0)
    from_end = np.where(column < lengths, data[np.maximum(offsets[1:] - 1 - column, 0)], 0)
    long = np.flatnonzero(lengths == size)
    kind = np.min_scalar_type(2 * size)
    lefts, rights = [long[:0]], [long[:0]]
    for at in range(0, len(long), max(1, STRIP // len(lengths))):
        own = long[at : at + max(1, STRIP // len(lengths))]
        shared = []
        for matrix in (from_start, from_end):
            same = np.ones((len(own), len(lengths)), dtype=bool)
            count = np.zeros(same.shape, dtype=kind)
            for letters in matrix:
                same &= letters[own, None] == letters
                count += same
            shared.append(count)
        prefix, suffix = shared
        near = (prefix + suffix >= size - 1) & (prefix < size)
        near &= (prefix < size // 2) & (suffix >= size // 2) if back else prefix >= size // 2
        if blocks is not None:
            near &= blocks[own, None] != blocks
        x, y = np.nonzero(near)
        x = own[x]
        shorter = lengths[y] < size
        lefts += [x, y[shorter]]
        rights += [y, x[shorter]]
    return np.concatenate(lefts), np.concatenate(rights)
