"""Loading result files, scenario reports and price logs from their lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import rows

RESULT_FILE = [
    "DATE,VARIATION,PRICE,STRIKE PRICE",
    "2024-01-03,Original,9.50,140.0",
    "2024-01-04,Original,10.00,140.0",
    "DATE,VARIATION,PRICE,STRIKE PRICE",
    "2024-01-03,1,11.25,141.5,extra",
]


def test_distributed_numbering_equals_a_window(spark):
    from pyspark.sql import Window

    from optionframe.operators.numbering import number_rows
    data = [("hot" if i % 3 else f"c{i % 7}", i % 11, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, a long, b long").repartition(9)
    got = {(r.g, r.a, r.b, r.n) for r in number_rows(df, ["g"], ["a", "b"], "n").collect()}
    want = {(r.g, r.a, r.b, r.n) for r in df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy("a", "b")) - 1).collect()}
    assert len(got) == 3000
    # ties in (a, b) may swap numbers, so compare the numbers each (g, a, b) receives
    by_key = {}
    for g, a, b, n in got:
        by_key.setdefault((g, a, b), set()).add(n)
    by_key_want = {}
    for g, a, b, n in want:
        by_key_want.setdefault((g, a, b), set()).add(n)
    assert by_key == by_key_want
