"""Near-duplicate embeddings by spherical-cap filters.

Filter directions come from a product code: a rotated vector is cut into four
parts, each part has a few random code words, and every combination of words is
one direction.  A vector is decoded to all directions that it exceeds the
threshold on; similar vectors share some.  Vectors meet in the buckets of a label
and filter, and their cosine is computed there in double precision.

Links are counted where they are found and never become rows: a pair counts in
the first filter that it shares, and a bucket hands on one link for each vector
towards the smallest of its component.  Equal vectors are one entry with a count,
and a bucket of more than `TILE` entries is compared tile by tile.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.llm.components import component_labels
from optionframe.llm.vector_search import finite

PARTS = 4
WORDS = 13
#: In standard deviations of a random vector's product with a direction.
THRESHOLD = 3.0
#: A vector that exceeds fewer filters is decoded to so many of its best ones.
LEAST_FILTERS = 24
TILE = 512
ENTRIES_A_GROUP = 2048


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label with a cosine of at least `min_cosine`.

    Reads `vec_id` (long), `embedding` (array of numbers) and `label`; other columns
    are ignored.  Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id reachable, itself included) and
    kept (vec_id = component_id).  Vectors that are null, zero or hold null or
    non-finite components, and rows with a null label or vec_id, link with nothing.
    Repeated rows are vectors of their own that link with each other.  Vectors of
    different lengths never link.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector"))
    able = finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = (rows.where(able).groupBy("label", "vector")
               .agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies")))
    dealt = (classes.mapInArrow(_decode, _schema(classes) + ", filters array<int>")
             .withColumn("dims", F.size("vector")).withColumn("filter", F.explode("filters")).checkpoint())

    found = _tiled(dealt).groupBy("batch").applyInArrow(
        lambda table: _links(table, min_cosine), "entry long, others long, least long").checkpoint()
    labels = component_labels(found.select(F.col("entry").alias("a"), F.col("least").alias("b")))
    counted = (classes.join(found.groupBy("entry").agg(F.sum("others").alias("others")), "entry", "left")
               .join(labels.withColumnRenamed("node", "entry"), "entry", "left")
               .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "entry").alias("component_id")))
    linked = rows.where(able).join(counted, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _directions(dims: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and the code words of each part, the same in every task."""
    rng = np.random.default_rng(dims)
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    words = [rng.standard_normal((WORDS, len(part))) for part in np.array_split(np.arange(dims), PARTS) if len(part)]
    return rotation, [w / np.linalg.norm(w, axis=1, keepdims=True) for w in words]


def decode(vectors: np.ndarray) -> list[np.ndarray]:
    """All filters that each vector exceeds, in rising order.

    Scores of the first parts and of the last parts are combined once each, and
    a filter's score is the sum of the two.  A vector whose parts suit few words
    gets its `LEAST_FILTERS` best filters, so that it can meet its neighbours too.
    """
    rotation, words = _directions(vectors.shape[1])
    turned = (vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)
              / np.abs(vectors).max(axis=1, keepdims=True)) @ rotation
    cuts = np.cumsum([w.shape[1] for w in words])[:-1]
    scores = [part @ w.T for part, w in zip(np.split(turned, cuts, axis=1), words, strict=True)]
    middle = (len(scores) + 1) // 2
    first, last = (_sums(half, len(vectors)) for half in (scores[:middle], scores[middle:]))
    least = THRESHOLD * np.sqrt(len(words) / vectors.shape[1])
    found = []
    for a, b in zip(first, last, strict=True):
        able = np.flatnonzero(a >= least - b.max())
        x, y = np.nonzero(a[able, None] + b >= least)
        own = able[x] * len(b) + y
        if len(own) < LEAST_FILTERS:
            own = np.sort(np.argpartition(-(a[:, None] + b).ravel(), min(LEAST_FILTERS, len(a) * len(b)) - 1)[:LEAST_FILTERS])
        found.append(own.astype(np.int32))
    return found


def _sums(scores: list[np.ndarray], n: int) -> np.ndarray:
    total = np.zeros((n, 1))
    for s in scores:
        total = (total[:, :, None] + s[:, None, :]).reshape(n, -1)
    return total


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        filters: list = [None] * batch.num_rows
        sizes = lists.value_lengths().to_numpy()
        for dims in np.unique(sizes):
            rows = np.flatnonzero(sizes == dims)
            vectors = lists.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dims)
            for row, own in zip(rows, decode(vectors), strict=True):
                filters[row] = own
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(filters, pa.list_(pa.int32()))],
                                         names=[*batch.schema.names, "filters"])


def _tiled(dealt: DataFrame) -> DataFrame:
    """Entries with their bucket's tile pairs, gathered into batches of about `ENTRIES_A_GROUP`."""
    bucket = ["label", "dims", "filter"]
    sizes = dealt.groupBy(*bucket).count().withColumn("tiles", F.ceil(F.col("count") / TILE)).where("count > 1")
    tiled = (dealt.join(sizes.drop("count"), bucket)
             .withColumn("tile", F.pmod(F.xxhash64("entry"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("cell", F.xxhash64(*bucket, F.least("tile", "other"), F.greatest("tile", "other"))))
    batches = max(1, dealt.count() // ENTRIES_A_GROUP)
    return tiled.select(F.pmod("cell", F.lit(batches)).alias("batch"), "cell", "filter", "tile", "other", "entry", "copies", "vector", "filters")


def _links(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links within the cells of a batch: for each linked entry the rows it links to, and the smallest entry of its component."""
    table = table.sort_by([("cell", "ascending"), ("entry", "ascending")]).combine_chunks()
    cells = table.column("cell").to_numpy()
    cuts = np.flatnonzero(np.diff(cells)) + 1
    out = []
    for start, end in itertools.pairwise([0, *cuts, len(cells)]):
        if end - start < 2:
            continue
        part = table.slice(start, end - start)
        vectors = part.column("vector").combine_chunks().flatten().to_numpy().reshape(end - start, -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= min_cosine
        tile, other = part.column("tile").to_numpy(), part.column("other").to_numpy()
        if (tile != other).any():
            linked &= tile[:, None] != tile
        np.fill_diagonal(linked, False)
        own = np.flatnonzero(linked.any(axis=1))
        if not len(own):
            continue
        linked = linked[np.ix_(own, own)]
        part = part.take(pa.array(own))
        entry = part.column("entry").to_numpy()
        earlier = _share_earlier(part.column("filters").combine_chunks(), part.column("filter")[0].as_py())
        others = (linked & ~earlier) @ part.column("copies").to_numpy()
        least = np.arange(len(own))
        while True:
            lower = np.minimum(least, np.where(linked, least, len(own)).min(axis=1))
            if (lower == least).all():
                break
            least = lower
        out.append((entry, others, entry[least]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3
    return pa.table({name: c.astype(np.int64) for name, c in zip(("entry", "others", "least"), columns, strict=True)})


def _share_earlier(filters: pa.ListArray, current: int) -> np.ndarray:
    """Which entries of a bucket share a filter before the current one."""
    numbers = filters.flatten().to_numpy()
    rows = np.repeat(np.arange(len(filters)), filters.value_lengths().to_numpy())
    before = numbers < current
    _, columns = np.unique(numbers[before], return_inverse=True)
    has = np.zeros((len(filters), columns.max(initial=-1) + 1), dtype=np.float32)
    has[rows[before], columns] = 1
    return has @ has.T > 0
