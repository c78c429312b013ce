"""Operators on embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from optionframe.llm import cap_filters, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((900, 64)) / 8
    data[600:] = data[:300] + 0.02 * rng.standard_normal((300, 64))
    data[:40] = data[0] + 0.01 * rng.standard_normal((40, 64))
    rows = [(i, [float(np.float32(x)) for x in v], i % 3, 0.0) for i, v in enumerate(data)]
    odd = [(1000, None, 1, 0.0), (1001, [float("nan")] * 64, 1, 0.0), (1002, [None] * 64, 1, 0.0),
           (1003, [0.0] * 64, 1, 0.0), (1004, rows[1][1], None, 0.0), (1005, rows[1][1], 1, 0.0)]
    return rows, odd, spark.createDataFrame(rows + odd, SCHEMA)


def test_top_matches_equal_all_scores(vectors, spark):
    rows, odd, df = vectors
    able = rows + odd[3:]
    ids, data = np.array([r[0] for r in able]), np.floor(np.array([r[1] for r in able]) * 1024).astype(int)
    got = vector_search.top_matches(df, F.col("vec_id") % 100 == 0).toPandas()
    for query, found in got.groupby("query_id"):
        scores = data @ data[np.flatnonzero(ids == query)[0]]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        assert found.sort_values("rank")[["vec_id", "score"]].values.tolist() == [[ids[i], scores[i]] for i in order]
    assert got.query_id.nunique() == 9
    assert vector_search.top_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_links_reach_the_recall_of_all_pairs(vectors, spark):
    rows, odd, df = vectors
    got = cap_filters.near_vectors(df).toPandas().set_index("vec_id")
    able = [*rows, odd[5]]
    data = np.array([r[1] for r in able])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    label = np.array([r[2] for r in able])
    links = ((data @ data.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = got.loc[[r[0] for r in able]].n_links.to_numpy()
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert (got.loc[[r[0] for r in odd[:5]]].n_links == 0).all() and len(got) == len(rows) + len(odd)
    assert cap_filters.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_limit_share_a_filter():
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x, y = unit(rng.standard_normal((5000, 64))), rng.standard_normal((5000, 64))
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * unit(y - (x * y).sum(axis=1, keepdims=True) * x)
    missed = sum(not len(np.intersect1d(a, b)) for a, b in zip(cap_filters.decode(x), cap_filters.decode(y), strict=True))
    assert missed <= 0.008 * len(x)
