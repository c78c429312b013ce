"""Exact top-k search by inner product with an impact-ordered index.

Vectors and queries are dealt into blocks of bounded size and each pair of
blocks is searched in one task.  For every dimension the index holds segments of
vectors whose components round down to the same impact.  A query works through
the segments by falling contribution, adding each to its vectors' scores.  It
stops only when the bound on what is still missing proves that few vectors can
be among the best; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components in a block of vectors: 32,768 vectors of 64 dimensions, fewer of longer ones.
VALUES_A_BLOCK = 1 << 21
QUERIES_A_BLOCK = 512
#: Components are rounded down to multiples of 2**IMPACT_BITS for the index.
IMPACT_BITS = 5
#: Segments that are added to the scores before the bound is looked at again.
SEGMENTS_A_STEP = 128
#: Once no more than one vector in so many can be among the best, these are scored exactly.
RESCORED = 8


def finite(vector: str) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_matches(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The `k` vectors with the highest integer inner product for each query.

    Reads `vec_id` (long) and `embedding` (array of numbers, each taken as
    floor(1024 * x)); other columns are ignored.  Rows for which `queries` is
    true are the queries and every vector is a candidate but those with the
    query's own id.  Returns query_id, rank (from 1), vec_id, score; equal scores go
    by the smaller vec_id.  Null vectors and vectors with null or non-finite
    components take no part, nor do rows without an id; vectors meet only those
    of their length.  Repeated rows count once, and a query id with several
    vectors uses the smallest.
    """
    taking_part = (vectors.where(F.col("vec_id").isNotNull() & finite("embedding"))
                   .select(F.col("vec_id").cast("long").alias("vec_id"), queries.alias("asked"), F.size("embedding").alias("dims"),
                           F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
                   .distinct())
    asked = taking_part.where("asked").groupBy("vec_id", "dims").agg(F.min("vector").alias("vector"))
    n_values, n_asked = taking_part.agg(F.coalesce(F.sum("dims"), F.lit(0)), F.count_if("asked")).first()
    row_blocks, query_blocks = -(-n_values // VALUES_A_BLOCK) or 1, -(-n_asked // QUERIES_A_BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    rows = taking_part.select("dims", deal(row_blocks).alias("rows"), each(query_blocks).alias("asks"), "vec_id", "vector")
    asks = asked.select("dims", each(row_blocks).alias("rows"), deal(query_blocks).alias("asks"), "vec_id", "vector")

    def search(own: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if own.num_rows and queries.num_rows:
            ids = own.column("vec_id").to_numpy()
            order = np.argsort(ids)
            index = ImpactIndex(ids[order], _matrix(own)[order])
            for query_id, query in zip(queries.column("vec_id").to_pylist(), _matrix(queries), strict=True):
                out += [(query_id, *found) for found in index.best(query, query_id, k)]
        return pa.Table.from_pylist([dict(zip(("query_id", "vec_id", "score"), row, strict=True)) for row in out],
                                    schema=pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")]))

    cell = ["dims", "rows", "asks"]
    found = (rows.groupBy(*cell).cogroup(asks.groupBy(*cell))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(table.num_rows, -1)


class ImpactIndex:
    """Segments of equal impact for each dimension of a block of integer vectors, which are sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        impacts = vectors >> IMPACT_BITS
        segments = []
        for dim in range(vectors.shape[1]):
            order = np.argsort(impacts[:, dim], kind="stable").astype(np.int64)
            levels, starts = np.unique(impacts[order, dim], return_index=True)
            segments += [(dim, level, rows) for level, rows in zip(levels, np.split(order, starts[1:]), strict=True)]
        self.dims = np.array([s[0] for s in segments], dtype=np.int64)
        self.levels = np.array([s[1] for s in segments], dtype=np.int64) << IMPACT_BITS
        self.members = [s[2] for s in segments]
        self.sizes = np.array([len(m) for m in self.members], dtype=np.int64)

    def best(self, query: np.ndarray, query_id: int, k: int) -> list[tuple[int, int]]:
        """(id, score) of the k best vectors but those with the query's id."""
        width = (1 << IMPACT_BITS) - 1
        weights = query[self.dims]
        low = weights * self.levels + np.minimum(weights * width, 0)
        high = low + np.abs(weights) * width
        floor = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dims, low)
        gain = low - floor[self.dims]
        order = np.argsort(-gain, kind="stable")
        dims, reach = self.dims[order], (high - floor[self.dims])[order]
        # What a vector can still gain in a dimension: the rounding if its segment is done, else up to the next segment's high end.
        missing = np.zeros(len(query), dtype=np.int64)
        np.maximum.at(missing, dims, reach)
        following = np.zeros(len(order), dtype=np.int64)
        by_dim = np.argsort(dims, kind="stable")
        same = dims[by_dim[:-1]] == dims[by_dim[1:]]
        following[by_dim[:-1][same]] = reach[by_dim[1:][same]]
        following = np.maximum(following, (np.abs(query) * width)[dims])

        scores = np.zeros(len(self.ids), dtype=np.int64)
        scores[self.ids == query_id] = np.iinfo(np.int64).min // 2
        possible = np.arange(len(self.ids))
        for start in range(0, len(order), SEGMENTS_A_STEP):
            done = order[start : start + SEGMENTS_A_STEP]
            np.add.at(scores, np.concatenate([self.members[s] for s in done]), np.repeat(gain[done], self.sizes[done]))
            # Of several segments of one dimension the last one counts.
            missing[dims[start : start + SEGMENTS_A_STEP]] = following[start : start + SEGMENTS_A_STEP]
            if len(scores) > k:
                sure = np.partition(scores, -k)[-k]
                possible = np.flatnonzero(scores + missing.sum() >= sure)
                if len(possible) <= k + len(scores) // RESCORED:
                    break
        possible = possible[self.ids[possible] != query_id]
        exact = self.vectors[possible] @ query
        top = np.argsort(-exact, kind="stable")[:k]
        return [(int(self.ids[possible[i]]), int(exact[i])) for i in top]
