"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles.  Two small
collections of bands are computed per document, `BANDS` on each side, two
minhashes to a band.  A table key combines one band of either side, so
2 * BANDS bands give BANDS**2 tables of four minhashes each, instead of
4 * BANDS**2 minhashes.  Documents that meet in a table are candidates; every
link is confirmed on the full sets.  A pair at similarity 0.75 meets in some
table with probability 0.997, at 0.85 with 0.99999.

Candidates are compared in three steps, so that a large group of copies is not
expanded into all its pairs.  First each set is compared with one central set, the
one that shares most of its shingles with others in the largest bucket that the set is
in, and the links found are closed to components.  Then the sets that are still apart from
the central set of one of their buckets, or from another drawn anew for each table, are
compared with these.  Last, only in buckets that still hold several components, the
members outside the bucket's largest component are compared with all members of
other components.  So every candidate pair is either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionframe.llm.components import component_labels
from optionframe.llm.hot_groups import join_groups
from optionframe.llm.textarrays import mix, slices, span_hashes, words

WIDTH = 5
BANDS = 8
PARTS = 32
_STEP = np.uint64(0x9FB21C651E98DF25)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent` of their union.

    Reads `doc_id` (long) and `text`; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles (0 for a null, empty or blank text, which
    is linked with nothing), component_id (the smallest doc_id reachable through
    links, itself included) and kept (doc_id = component_id).  A text of fewer
    than five words is one shingle.  Repeated rows link like any other copies
    and all carry the same ids; a null doc_id is never chosen while the group has
    another one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signatures, _SIGNED).checkpoint()
    classes = (signed.where("n_shingles > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n"), F.count("*").alias("copies"),
                    *(F.min(c).alias(c) for c in _BAND_COLUMNS)))
    met = _shared_entries(classes).checkpoint()
    candidates = classes.join(met.select("set_id").distinct(), "set_id", "left_semi").checkpoint()
    sets = _sets_of(docs, candidates).checkpoint()
    known = _able_to_link(candidates, sets, percent).checkpoint()
    entries = met.join(known.select("set_id", (F.col("total") / F.col("n")).alias("share")), "set_id").checkpoint()

    links = _confirmed(_pairs_with_centres(entries, known, percent), sets, percent).checkpoint()
    links = links.union(_confirmed(_pairs_apart(entries, known, component_labels(links), percent), sets, percent)).checkpoint()
    links = links.union(_confirmed(_pairs_across(entries, known, component_labels(links), percent), sets, percent)).checkpoint()

    groups = (classes.select("set_id", "first_id", "copies")
              .join(component_labels(links).withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")).checkpoint())
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("sets")).checkpoint()
    named = join_groups(groups, names, ["component"], "sets").select("set_id", "component_id", "copies").checkpoint()
    columns = ["doc_id", "n_shingles", "component_id"]
    return (join_groups(signed.where("set_id is not null"), named, ["set_id"], "copies").select(columns)
            .union(signed.where("set_id is null").withColumn("component_id", F.lit(None).cast("long")).select(columns))
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch."""
    data, starts, ends, doc = words(batch.column("text"))
    word = span_hashes(data, starts, ends)
    shingle = np.zeros(len(word), dtype=np.uint64)
    for k in range(WIDTH):
        n = max(0, len(word) - k)
        shingle[:n] = shingle[:n] * _STEP + word[k:]
    shingle = mix(shingle)
    first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
    for i in range(batch.num_rows):
        own = slice(first[i], first[i + 1])
        n = own.stop - own.start
        if n < WIDTH:
            whole = np.full(min(n, 1), n, dtype=np.uint64)
            for k in range(own.start, own.stop):
                whole = whole * _STEP + word[k : k + 1]
            yield mix(whole)
            continue
        found = np.sort(shingle[own.start : own.stop - WIDTH + 1])
        yield found[np.concatenate([[True], found[1:] != found[:-1]])]


def _set_id(found: np.ndarray) -> int:
    """A hash of the whole set, which names the documents that share it."""
    total = np.add.reduce(found * _STEP ^ (found >> np.uint64(29)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(found))], dtype=np.uint64)).view(np.int64)[0])


_BAND_COLUMNS = [f"{side}{i}" for side in ("left", "right") for i in range(BANDS)]
_SIGNED = "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{c} long" for c in _BAND_COLUMNS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, 4 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
    for piece in (p for b in batches for p in slices(b)):
        sets = list(shingle_sets(piece))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        full = sizes > 0
        bands = np.zeros((2 * BANDS, len(sets)), dtype=np.int64)
        if full.any():
            every = np.concatenate(sets)
            begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            least = [np.minimum.reduceat(every * f, begins) for f in factors]
            for i in range(2 * BANDS):
                bands[i, full] = mix(least[2 * i] * _STEP + least[2 * i + 1] + np.uint64(i)).view(np.int64)
        empty = pa.array(~full)
        null = pa.scalar(None, pa.int64())
        columns = [np.array([_set_id(s) for s in sets], dtype=np.int64), *bands]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(sizes), *(pc.if_else(empty, null, pa.array(c)) for c in columns)],
            names=["doc_id", "n_shingles", "set_id", *_BAND_COLUMNS])


def _sides() -> tuple[Column, Column]:
    return F.array(*_BAND_COLUMNS[:BANDS]).alias("lefts"), F.array(*_BAND_COLUMNS[BANDS:]).alias("rights")


def _shared_entries(classes: DataFrame) -> DataFrame:
    """Table entries (left, right, set_id) of buckets that hold several sets.

    A band that no other set has can't lead to a shared bucket, so bands are
    counted first and only shared ones are combined.  A set can have BANDS**2 entries,
    so what else is known of it stays out of them.
    """
    bands = classes.select("set_id", F.explode(F.array(*_BAND_COLUMNS)).alias("band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    own = bands.join(shared, "band").groupBy("set_id").agg(F.collect_set("band").alias("shared"))
    entries = (classes.select("set_id", *_sides()).join(own, "set_id")
               .withColumn("left", F.explode(F.array_intersect("lefts", "shared")))
               .withColumn("right", F.explode(F.array_intersect("rights", "shared")))
               .select("left", "right", "set_id"))
    full = entries.groupBy("left", "right").count().where("count > 1").select("left", "right")
    return entries.join(full, ["left", "right"])


def _sets_of(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The full sets (set_id, shingles) of the documents that have candidates."""
    wanted = candidates.select(F.col("first_id").alias("wanted_id")).distinct()
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    return texts.mapInArrow(_full_sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in (p for b in batches for p in slices(b)):
        sets = [s for s in shingle_sets(piece) if len(s)]
        if sets:
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], type=pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                names=["set_id", "shingles"])


def _able_to_link(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What is known of each set: its size, bands and `common`, how many of a set's shingles some other candidate has too, in each of `PARTS` hash parts.

    No overlap can exceed the smaller count, part by part.  So sets with too many
    shingles of their own are left out here, and most pairs of loose copies that
    miss the threshold never fetch their sets.
    """
    shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    part = F.pmod("shingle", F.lit(PARTS))
    counts = lambda name: [F.count_if(part == k).alias(f"{name}{k}") for k in range(PARTS)]
    alone = (shingles.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
             .where("sets = 1").groupBy("set_id").agg(*counts("alone")))
    common = [F.col(f"all{k}") - F.coalesce(f"alone{k}", F.lit(0)) for k in range(PARTS)]
    able = (shingles.groupBy("set_id").agg(*counts("all")).join(alone, "set_id", "left")
            .select("set_id", F.struct(*(c.alias(f"c{k}") for k, c in enumerate(common))).alias("common")))
    total = sum((F.col(f"common.c{k}") for k in range(PARTS)), F.lit(0))
    return (candidates.select("set_id", "n", *_sides()).join(able, "set_id").withColumn("total", total)
            .where(100 * F.col("total") >= percent * F.col("n")))


def _in_reach(percent: int) -> Column:
    """Whether x and y could overlap enough, judged by sizes and `common` alone."""
    most = sum((F.least(f"x.common.c{k}", f"y.common.c{k}") for k in range(PARTS)), F.lit(0))
    return ((F.col("x.set_id") != F.col("y.set_id"))
            & ((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))))


def _pairs_with_centres(entries: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Each set with the central set of the largest bucket that it is in: one pair a set."""
    centres = entries.groupBy("left", "right").agg(F.max_by("set_id", F.struct("share", "set_id")).alias("y"), F.count("*").alias("size"))
    chosen = (entries.join(centres, ["left", "right"]).groupBy(F.col("set_id").alias("x"))
              .agg(F.max_by("y", F.struct("size", "left", "right")).alias("y")))
    return _reachable(chosen, known, percent)


def _pairs_apart(entries: DataFrame, known: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Sets with the central and one drawn member of each of their buckets, where these are of another component."""
    placed = _with_components(entries, labels)
    member = F.struct("set_id", "component")
    drawn = placed.groupBy("left", "right").agg(
        F.max_by(member, F.struct("share", "set_id")).alias("central"),
        F.min_by(member, F.xxhash64("set_id", "left", "right")).alias("any"))
    apart = (placed.join(drawn, ["left", "right"]).select("set_id", "component", F.explode(F.array("central", "any")).alias("y"))
             .where(F.col("component") != F.col("y.component")))
    return _reachable(apart.select(F.col("set_id").alias("x"), F.col("y.set_id").alias("y")).distinct(), known, percent)


def _reachable(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs of set ids (x, y) that could overlap enough, with what is known of either set."""
    of_set = F.struct("set_id", "n", "common")
    return (pairs.where("x <> y").join(known.select(F.col("set_id").alias("y"), of_set.alias("of_y")), "y")
            .join(known.select(F.col("set_id").alias("x"), of_set.alias("of_x")), "x")
            .select(F.col("of_x").alias("x"), F.col("of_y").alias("y")).where(_in_reach(percent)))


def _with_components(entries: DataFrame, labels: DataFrame) -> DataFrame:
    return (entries.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))


def _pairs_across(entries: DataFrame, known: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different components; a pair that meets in several tables comes from the first."""
    placed = _with_components(entries, labels)
    main = (placed.groupBy("left", "right", "component").count()
            .groupBy("left", "right").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                          F.count("*").alias("components"))
            .where("components > 1").select("left", "right", "main"))
    mixed = placed.join(main, ["left", "right"]).join(known, "set_id")
    x, y = mixed.where("component <> main").alias("x"), mixed.alias("y")
    return (x.join(y, (F.col("x.left") == F.col("y.left")) & (F.col("x.right") == F.col("y.right"))
                   & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id")))
                   & _in_reach(percent)
                   & (F.array_intersect("x.lefts", "y.lefts")[0] == F.col("x.left"))
                   & (F.array_intersect("x.rights", "y.rights")[0] == F.col("x.right")))
            .select(F.struct("x.set_id", "x.n").alias("x"), F.struct("y.set_id", "y.n").alias("y")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) whose full sets overlap enough, as links (a, b)."""
    near = pairs.select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b"),
                        (F.col("x.n") + F.col("y.n")).alias("sum")).distinct()
    common = F.size(F.array_intersect("x", "y"))
    return (near.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.col("sum") - F.col("common")))
            .select("a", "b"))
