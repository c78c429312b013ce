"""Language-model scores of whole texts by a probabilistic suffix tree over words.

A text is its lower-cased words and an end mark.  The tree holds contexts of up to
`DEPTH` preceding words.  A context is kept if it occurs often enough to be judged and,
with one occurrence left out each time, foretells what follows it better than the
longest shorter context kept; the tree so grows with the corpus.  Distributions are smoothed
towards the shorter context, and a token is scored in the longest context kept.  Words
that training texts hardly have are spelled byte by byte.  Beside the model's score there
is a plain one from word counts.

Neither the tree nor the word counts have to fit one machine: both stay tables.  Contexts
are counted level by level, and only below those that are frequent.  Texts are dealt into groups.
The entries that training texts have most often are sent to every task, as nearly every group needs them;
each group is joined with just those of the other entries that occur in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionframe.config import fresh_dir
from optionframe.llm.textarrays import mix, slices, span_hashes, words

DEPTH = 3
#: Occurrences from which on a context's distribution is judged, whatever the size of the corpus.
#: Words rarer than that are foretold by no context.
LEAST_CONTEXT = 50
#: Occurrences from which on a word can stand out after a context.
LEAST_FOLLOWER = 3
#: Nats by which a follower's count has to speak against the chance that the shorter context gives it.
MIN_EVIDENCE = 6.0
#: Nats a token by which a context has to improve on the shorter one.
MIN_DIVERGENCE = 0.01
#: Words that occur so often are symbols; the share of the others is the chance of a word that is spelled.
LEAST_WORD = 2
#: Weight of the shorter context when spelling, in occurrences.
SMOOTHING = 4.0
#: Bytes of text that are scored together.
GROUP_BYTES = 32 << 20
#: Filters of sequences have 2 ** FILTER_BITS bits at any size of the corpus; what they let through too much is left out by joins.
FILTER_BITS = 26
#: Most entries of the model that every task holds, whatever the size of the corpus; the others are joined.
SHARED_ENTRIES = 1 << 21
#: Sequences that a task gathers before it hands them on.
HELD_ROWS = 1 << 21
#: Training tokens for each part into which the counts of sequences are dealt.
PART_TOKENS = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_END, _ALL = np.uint64(1), np.uint64(2)
_SPACE = 0x20


def joined(before: np.ndarray | np.uint64, symbol: np.ndarray | np.uint64) -> np.ndarray:
    """One number for a sequence of words and the word after it."""
    return mix(before * _ODD + symbol)


def tokens(found: tuple, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, an end mark after them, and the number of tokens of each text."""
    data, starts, ends, doc = found
    sizes = np.bincount(doc, minlength=n_texts) + 1
    symbols = np.full(sizes.sum(), _END)
    symbols[np.arange(len(doc)) + doc] = span_hashes(data, starts, ends)
    return symbols, sizes


def context(symbols: np.ndarray, sizes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The `depth` tokens before each one as one number, and whether a text has so many; its start counts as one."""
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = None
    for back in range(depth, 0, -1):
        moved = np.full(len(symbols), _END)
        moved[back:] = symbols[: max(len(symbols) - back, 0)]
        before = moved if before is None else joined(before, moved)
    return before, place >= depth - 1


def spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the words, a space after each word, with the two bytes before it in the word; and where words begin."""
    sizes = ends - starts
    begins = np.cumsum(sizes + 1) - sizes - 1
    stream = np.full(int(sizes.sum()) + len(sizes), _SPACE, dtype=np.int32)
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    stream[step + np.repeat(begins, sizes)] = data[step + np.repeat(starts, sizes)]
    last = np.concatenate([[_SPACE], stream])[: len(stream)]
    second = np.where(last == _SPACE, _SPACE, np.concatenate([[_SPACE, _SPACE], stream])[: len(stream)])
    return second << 16 | last << 8 | stream, begins


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the groups of about `GROUP_BYTES` that neighbouring texts form."""
    group, held = TaskContext.get().partitionId() << 32, 0
    for piece in (p for b in batches for p in slices(b)):
        if held >= GROUP_BYTES:
            group, held = group + 1, 0
        held += piece.column("text").nbytes
        yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(np.full(piece.num_rows, group))], names=[*piece.schema.names, "group"])


def _taught(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words and number of the training texts, slice by slice."""
    for piece in (p for b in batches for p in slices(b)):
        texts = piece.column("text").filter(piece.column("training"))
        if len(texts):
            yield words(texts), len(texts)


def _symbol_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often training texts have each token, and each byte after the two before it."""
    for found, n_texts in _taught(batches):
        codes, _ = spelling(*found[:3])
        for is_byte, keys in ((False, tokens(found, n_texts)[0].view(np.int64)), (True, codes)):
            keys, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_byte)), pa.array(keys.astype(np.int64)), pa.array(counts)],
                                             names=["is_byte", "key", "n"])


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every `key` of the table, and by chance for some others."""
    slot = f"shiftrightunsigned(key, {64 - FILTER_BITS})"
    rows = (keys.groupBy(F.expr(f"shiftright({slot}, 6)").alias("at"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast({slot} & 63 AS int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def _keyed(rows: DataFrame, value: str) -> DataFrame:
    """Context and word of each row as one key, beside a value, the count and whether the row is about the context itself."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(joined(before, word).view(np.int64)), batch.column("value"), batch.column("n"), pa.array(word == _ALL)],
                                             names=["key", "value", "n", "of_context"])

    return (rows.select("context", "word", F.col(value).cast("double").alias("value"), "n")
            .mapInArrow(keyed, "key long, value double, n long, of_context boolean"))


def _entries(known: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in ascending order, their values, and where the keys with the same first bits begin."""
    keys, values = known.column("key").to_numpy().view(np.uint64), known.column("value").to_numpy()
    order = np.argsort(keys)
    keys, values = np.append(keys[order], ~np.uint64(0)), np.append(values[order], 0.0)
    bits = max(len(order).bit_length() - 1, 1)
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return keys, values, np.searchsorted(keys[:-1], firsts).astype(np.int32)


def _find(entries: tuple[np.ndarray, np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The value of each key, 0 where there is none."""
    keys, values, begins = entries
    at = begins[wanted >> np.uint64(65 - len(begins).bit_length())]
    behind = np.flatnonzero(keys[at] < wanted)
    while len(behind):
        at[behind] += 1
        behind = behind[keys[at[behind]] < wanted[behind]]
    return np.where(keys[at] == wanted, values[at], 0.0)


def _shared_and_other(model: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The most frequent entries, at most `SHARED_ENTRIES`, and a table of all others."""
    level = F.floor(F.log2("n") * 4)
    least, held = 1 << 10, 0
    for row in sorted(model.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > SHARED_ENTRIES:
            break
        least = row["level"]
    return model.where(level >= least).select("key", "value").toArrow(), model.where(level < least).select("key", "value")


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, in ascending order, and the sum of its counts."""
    order = np.argsort(keys)
    ascending = keys[order]
    first = np.flatnonzero(np.append(True, ascending[1:] != ascending[:-1]))
    return order[first], np.add.reduceat(n[order], first)


def _followers(depth: int, frequent, common, parts: int) -> Callable:
    """Count which common words follow the frequent contexts of one depth; word `_ALL` has a context's own count.

    Counts leave in blocks of context, shorter context, word and count, one for each part of the sequences:
    most sequences occur once, and as rows of their own they would cost more than all the counting.
    """
    borders = np.array([(part << 64) // parts for part in range(1, parts)], dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on(rows: list) -> pa.RecordBatch:
            before, shorter, word = (np.concatenate(c) for c in zip(*rows, strict=True))
            follows = _passes(common.value, word)
            before, shorter = (np.concatenate([c[follows], c]) for c in (before, shorter))
            word = np.concatenate([word[follows], np.full(len(word), _ALL)])
            keys = joined(before, word)
            at, n = _summed(keys, np.ones(len(keys), dtype=np.uint64))
            cuts = [0, *np.searchsorted(keys[at], borders), len(at)]
            block = np.stack([before[at], shorter[at], word[at], n])
            return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([block[:, i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)])],
                                              names=["part", "block"])

        rows, held = [], 0
        for found, n_texts in _taught(batches):
            symbols, sizes = tokens(found, n_texts)
            before, exists = context(symbols, sizes, depth)
            shorter = context(symbols, sizes, depth - 1)[0] if depth > 1 else np.zeros_like(symbols)
            chosen = exists & _passes(frequent.value, before)
            rows.append((before[chosen], shorter[chosen], symbols[chosen]))
            held += len(rows[-1][0])
            if held >= HELD_ROWS:
                yield handed_on(rows)
                rows, held = [], 0
        if held:
            yield handed_on(rows)

    return count


def _frequent_followers(part: pa.Table) -> pa.Table:
    """Add up the blocks of one part; only sequences that can matter become rows."""
    before, shorter, word, n = np.concatenate([np.frombuffer(b.as_buffer(), dtype=np.uint64).reshape(4, -1) for b in part.column("block")], axis=1)
    at, n = _summed(joined(before, word), n) if len(n) else (np.empty(0, dtype=np.int64), n)
    enough = n >= np.where(word[at] == _ALL, LEAST_CONTEXT, LEAST_FOLLOWER).astype(np.uint64)
    at, n = at[enough], n[enough]
    return pa.table({name: c.view(np.int64) for name, c in (("context", before[at]), ("shorter", shorter[at]), ("word", word[at]), ("n", n))})


def _stored(table: DataFrame) -> DataFrame:
    """The table, written once; compressed columns take a fraction of a checkpoint's space."""
    path = fresh_dir(table.sparkSession, "language-model")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def kept_contexts(docs: DataFrame, counts: DataFrame, n_tokens: int) -> DataFrame:
    """The tree: what words occur beyond chance after each context kept, and under word `_ALL` the weight of the shorter context.

    `counts` has the `key` and count `n` of each token of the training texts among `docs`.
    """
    spark = docs.sparkSession
    end, every = int(_END), int(_ALL)
    chances = counts.select(F.lit(0).cast("long").alias("shorter"), F.col("key").alias("word"), (F.col("n") / (n_tokens + 1)).alias("chance"))
    frequent = counts.where(F.col("n") >= LEAST_CONTEXT).select("key")
    common = bits = spark.sparkContext.broadcast(_filter(frequent))
    tree = []
    for depth in range(1, DEPTH + 1):
        rows = _stored(docs.select("text", "training").mapInArrow(_followers(depth, bits, common, 1 + n_tokens // PART_TOKENS), "part int, block binary")
                       .groupBy("part").applyInArrow(_frequent_followers, "context long, shorter long, word long, n long"))
        of_all = F.col("word") == every
        n, chance, expected = F.col("n"), F.col("chance"), F.col("all") * F.col("chance")
        stands_out = (n - 1 > expected) & (n * F.log(n / expected) - (n - expected) >= MIN_EVIDENCE)
        judged = _stored(rows.where(~of_all).join(rows.where(of_all).select("context", n.alias("all")), "context").join(chances, ["shorter", "word"])
                         .select("context", "word", "n", "all", "chance", F.when(stands_out, (n - 1 - expected) / F.col("all")).alias("share")))
        # Each logarithm is at most what the follower gains, so the sum never overstates a context.
        kept = _stored(judged.where("share IS NOT NULL").groupBy("context", "all")
                       .agg(F.sum(n * F.log1p(F.col("share") / chance)).alias("gain"), (1 - F.sum("share")).alias("back"))
                       .where(F.col("gain") / F.col("all") + F.log("back") >= MIN_DIVERGENCE).select("context", "back", "all"))
        tree += [judged.where("share IS NOT NULL").join(kept.select("context"), "context", "left_semi").select("context", "word", F.col("share").alias("value"), "n"),
                 kept.select("context", F.lit(every).cast("long").alias("word"), F.col("back").alias("value"), F.col("all").alias("n"))]
        chances = judged.join(kept.select("context", "back"), "context", "left").select(
            F.col("context").alias("shorter"), "word",
            F.when(F.col("back").isNull(), chance).otherwise(F.coalesce("share", F.lit(0.0)) + F.col("back") * chance).alias("chance"))
        if depth < DEPTH:
            frequent = rows.where(~of_all & (F.col("word") != end) & (F.col("n") >= LEAST_CONTEXT))
            bits = spark.sparkContext.broadcast(_filter(_keyed(frequent, "n").select("key")))
    every_level = tree[0]
    for level in tree[1:]:
        every_level = every_level.union(level)
    return _stored(_keyed(every_level, "value"))


def spelling_chances(codes: np.ndarray, counts: np.ndarray, n_empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Log2 chances of each byte in rows, and the row that belongs to each pair of bytes before it.

    Pairs that training words have get a row of their own (at most 65,536 exist), others that of the last byte alone.
    """
    codes, counts = np.append(codes, _SPACE << 16 | _SPACE << 8 | _SPACE), np.append(counts, n_empty).astype(float)
    one = np.bincount(codes & 0xFFFF, weights=counts, minlength=1 << 16).reshape(256, 256)
    none = (one.sum(0) + SMOOTHING / 256) / (one.sum() + SMOOTHING)
    one = (one + SMOOTHING * none) / (one.sum(1, keepdims=True) + SMOOTHING)
    pairs, row = np.unique(codes >> 8, return_inverse=True)
    two = np.bincount(row * 256 + (codes & 0xFF), weights=counts, minlength=len(pairs) * 256).reshape(-1, 256)
    two = (two + SMOOTHING * one[pairs & 0xFF]) / (two.sum(1, keepdims=True) + SMOOTHING)
    rows = np.arange(1 << 16) & 0xFF
    rows[pairs] = 256 + np.arange(len(pairs))
    return np.log2(np.concatenate([one, two])).astype(np.float32), rows.astype(np.int32)


def _wanted(contexts, others) -> Callable:
    """What each group needs to know: its distinct words and sequences that pass the filter of the entries not held by every task."""
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on(group: int, keys: list) -> pa.RecordBatch:
            keys = np.unique(np.concatenate(keys)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), group)), pa.array(keys)], names=["group", "key"])

        current, keys = None, []
        for batch in batches:
            groups = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end == start:
                    continue
                if groups[start] != current:
                    if keys:
                        yield handed_on(current, keys)
                    current, keys = groups[start], []
                for piece in slices(batch.slice(start, end - start)):
                    symbols, sizes = tokens(words(piece.column("text")), piece.num_rows)
                    found = [symbols]
                    for depth in range(1, DEPTH + 1):
                        before, exists = context(symbols, sizes, depth)
                        whole = joined(before, _ALL)
                        held = exists & _passes(contexts.value, whole)
                        found += [whole[held], joined(before[held], symbols[held])]
                    keys.append(np.unique(np.concatenate([k[_passes(others.value, k)] for k in found])))
        if keys:
            yield handed_on(current, keys)

    return wanted


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text by a model of the texts for which `training` is true.

    Reads `doc_id` and `text`; a null text counts as empty.  Tokens are the lower-cased words
    and one end mark.  Returns one row per input row: doc_id, held_out (not in training),
    n_tokens, n_known (tokens that training texts have), train_tokens, base_score (log10
    probability by word counts with one added to each) and score (log10 probability by the
    suffix tree).  Without training texts every word is spelled with even chances.
    """
    spark = docs.sparkSession
    docs = _stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
                   .mapInArrow(_grouped, "doc_id long, text string, training boolean, group long"))
    symbols = _stored(docs.select("text", "training").mapInArrow(_symbol_counts, "is_byte boolean, key long, n long")
                      .groupBy("is_byte", "key").agg(F.sum("n").alias("n")))
    counts, n = symbols.where("not is_byte").select("key", "n"), F.col("n")
    vocabulary, train_tokens, repeated, ended = counts.agg(
        F.count("*"), F.coalesce(F.sum(n), F.lit(0)), F.coalesce(F.sum(F.when(n >= LEAST_WORD, n)), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("key") == int(_END), n)), F.lit(0))).first()
    bytes_seen = symbols.where("is_byte").select("key", "n").toArrow()  # at most 2**24 rows
    spelled = spark.sparkContext.broadcast(spelling_chances(*(bytes_seen.column(c).to_numpy() for c in ("key", "n")), ended))
    tree = kept_contexts(docs, counts, train_tokens)
    rare = np.log2(1 - repeated / (train_tokens + 1))
    contexts = spark.sparkContext.broadcast(_filter(tree.where("of_context")))
    shared, others = _shared_and_other(tree.select("key", "value", "n").union(counts.select("key", n.cast("double"), "n")))
    in_others = spark.sparkContext.broadcast(_filter(others))
    shared = spark.sparkContext.broadcast(_entries(shared))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        own_entries = _entries(known)

        def value(wanted: np.ndarray) -> np.ndarray:
            values = _find(shared.value, wanted)
            left = np.flatnonzero(values == 0)
            values[left] = _find(own_entries, wanted[left])
            return values

        chances, row_of = spelled.value
        out = []
        for piece in (p for b in texts.to_batches() for p in slices(b)):
            found = words(piece.column("text"))
            symbols, sizes = tokens(found, piece.num_rows)
            offsets = np.cumsum(sizes) - sizes
            distinct, place = np.unique(symbols, return_inverse=True)
            times = value(distinct)
            # An end mark is spelled as a word without letters.
            data, starts, ends, doc = found
            begin, stop = np.zeros((2, len(distinct)), dtype=np.int64)
            of_word = place[np.arange(len(doc)) + doc]
            begin[of_word], stop[of_word] = starts, ends
            codes, begins = spelling(data, begin, stop)
            letters = np.add.reduceat(chances[row_of[codes >> 8], codes & 0xFF].astype(float), begins)
            with np.errstate(divide="ignore"):
                own = np.logaddexp2(np.log2(np.where(times >= LEAST_WORD, times / (train_tokens + 1), 0.0)), letters + rare)[place]
                for depth in range(1, DEPTH + 1):
                    before, exists = context(symbols, sizes, depth)
                    whole = joined(before, _ALL)
                    held = np.flatnonzero(exists & _passes(contexts.value, whole))
                    back = value(whole[held])
                    held, back = held[back > 0], back[back > 0]
                    own[held] = np.logaddexp2(np.log2(value(joined(before[held], symbols[held]))), np.log2(back) + own[held])
            out.append(pa.table({
                "doc_id": piece.column("doc_id"), "held_out": pa.array(~piece.column("training").to_numpy(zero_copy_only=False)),
                "n_tokens": sizes, "n_known": np.add.reduceat((times > 0)[place].astype(np.int64), offsets),
                "train_tokens": np.full(piece.num_rows, train_tokens),
                "base_score": np.add.reduceat(np.log10(times + 1)[place], offsets) - sizes * np.log10(train_tokens + vocabulary + 1),
                "score": np.add.reduceat(own, offsets) * np.log10(2)}))
        return pa.concat_tables(out)

    wanted = docs.select("text", "group").mapInArrow(_wanted(contexts, in_others), "group long, key long").join(others, "key")
    return docs.groupBy("group").cogroup(wanted.groupBy("group")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
