"""Day expansion and file order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from optionframe.operators import horizon


def _contracts(spark, spans):
    data = [(i, "call", 0, dt.date(2024, 2, 28), dt.date(2024, 2, 28) + dt.timedelta(days=span),
             100.0, 0.2, 100.0, 0.01, "T", "S", dt.date(2024, 3, 29)) for i, span in enumerate(spans)]
    return spark.createDataFrame(data, "request_id long, option_type string, row_no long, "
                                       "valuation_date date, requested_expiry date, strike double, "
                                       "iv double, spot double, rate double, ticker string, "
                                       "contract_symbol string, expiry date")


def test_days_per_span(spark):
    contracts = _contracts(spark, [-1, 0, 1, 2])
    with_expiry = {r.request_id: r.n for r in horizon.horizon_expand(contracts)
                   .groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    without = {r.request_id: r.n for r in horizon.horizon_expand(contracts, include_expiry=False)
               .groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    assert [with_expiry.get(i, 0) for i in range(4)] == [0, 0, 1, 2]
    assert [without.get(i, 0) for i in range(4)] == [0, 0, 0, 1]


def test_calendar_days_and_leap_year(spark):
    grid = horizon.horizon_expand(_contracts(spark, [5])).orderBy("day").collect()
    assert [r.date for r in grid] == [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2),
                                      dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    assert grid[-1].t == 5 / 365
    assert all(r.variation_no == 0 and r.variation == "Original" for r in grid)


def test_result_order(spark):
    contracts = _contracts(spark, [3]).unionByName(
        _contracts(spark, [2]).withColumn("row_no", F.lit(1).cast("long")).withColumn(
            "request_id", F.lit(0).cast("long")))
    order = {(r.row_no, r.day): r.seq for r in horizon.result_order(horizon.horizon_expand(contracts)).collect()}
    assert order == {(0, 1): 1, (0, 2): 2, (0, 3): 3, (1, 1): 4, (1, 2): 5}
