"""Changes between chain downloads, and volatilities filled from neighbours."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from optionframe.operators.chain_changes import chain_changes
from optionframe.operators.market import chain_latest_snapshot
from optionframe.operators.volatility_fill import volatility_fill
from rows import chain

DAY, NOON, LATE = "2024-06-28", "2024-06-28T12:00:00", "2024-06-28T15:00:00"


def test_changes_follow_each_download(spark):
    row = lambda at, row_no, strike, iv: ("ABC", DAY, at, "call", row_no, "2024-07-19", strike, iv)
    evening = "2024-06-28T20:00:00"
    rows = [row(NOON, 0, 100.0, 0.2), row(NOON, 1, 110.0, float("nan")), row(NOON, 2, 120.0, None),
            row(LATE, 0, 110.0, float("nan")), row(LATE, 1, 120.0, 0.3), row(LATE, 1, 120.0, 0.3), row(LATE, 2, 120.0, 0.9),
            row(evening, 0, 100.0, 0.2), row(evening, 1, 110.0, float("nan")), row(evening, 2, 120.0, 0.3)]
    got = {(r.fetched_at.hour, r.strike, r.change, r.iv) for r in chain_changes(chain(spark, rows)).where("NOT isnan(iv) OR iv IS NULL").collect()}
    hours = [r.fetched_at.hour for r in chain(spark, rows).select("fetched_at").distinct().orderBy("fetched_at").collect()]
    assert got == {(hours[0], 100.0, "added", 0.2), (hours[0], 120.0, "added", None), (hours[1], 100.0, "dropped", 0.2),
                   (hours[1], 120.0, "changed", 0.3), (hours[2], 100.0, "added", 0.2)}


def test_applying_the_changes_gives_the_latest_downloads(spark, sf_small):
    listed = spark.read.parquet(f"{sf_small}/option_chain.parquet")
    contract = ["ticker", "expiry", "option_type", "contract_symbol"]
    last = chain_changes(listed).groupBy(*contract).agg(F.max_by("change", "fetched_at").alias("change")).where("change != 'dropped'").select(*contract)
    latest = listed.groupBy("ticker", "expiry").agg(F.max("fetched_at").alias("fetched_at"))
    expected = listed.join(latest, ["ticker", "expiry", "fetched_at"]).select(*contract).distinct()
    assert last.count() == expected.count() > 0
    assert last.exceptAll(expected).isEmpty()


def test_missing_volatilities_come_from_neighbours(spark):
    curve = [(90.0, None), (100.0, 0.2), (100.0, 0.4), (100.0, -1.0), (105.0, float("nan")), (120.0, 0.7), (130.0, float("inf")), (float("nan"), None)]
    rows = [("ABC", DAY, NOON, "put", i, "2024-07-19", 0.0, iv) for i, (_, iv) in enumerate(curve)]
    rows.append(("ABC", DAY, NOON, "call", 0, "2024-07-19", 100.0, None))
    strikes = F.element_at(F.array(*(F.lit(s) for s, _ in curve)), (F.col("row_no") + 1).cast("int"))
    table = chain(spark, rows).withColumn("strike", F.when(F.col("option_type") == "put", strikes).otherwise(F.col("strike")))
    got = {(r.option_type, r.row_no): (r.iv, r.source) for r in volatility_fill(chain_latest_snapshot(table)).collect()}
    assert got.pop(("put", 4)) == (pytest.approx(0.4), "between")
    assert got.pop(("put", 0)) == (pytest.approx(0.3), "edge") and got.pop(("put", 3)) == (pytest.approx(0.3), "between")
    assert got == {("put", 1): (0.2, "feed"), ("put", 2): (0.4, "feed"), ("put", 5): (0.7, "feed"), ("put", 6): (0.7, "edge"),
                   ("put", 7): (None, "none"), ("call", 0): (None, "none")}
