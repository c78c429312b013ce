"""Fixed-decimal text rounds the exact binary value, as printf-style formatting does."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from optionframe.functions.formatting import fixed


def test_fixed_matches_exact_rounding(spark):
    rng = random.Random(5)
    values = [0.38005, 2.675, 0.125, 1.005, -0.00001, -1.5, 0.0, -0.0, 0.00005, 0.1 + 0.2, 1e6 + 5e-5]
    values += [round(rng.uniform(-50, 900), rng.choice([2, 5, 6, 9])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for decimals in (2, 4):
        got = [r.t for r in df.select(fixed(F.col("x"), decimals).alias("t")).collect()]
        assert got == [f"{v:.{decimals}f}" for v in values]


def test_fixed_is_null_when_not_finite(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    assert [r.t for r in df.select(fixed(F.col("x"), 4).alias("t")).collect()] == [None, None, None]
