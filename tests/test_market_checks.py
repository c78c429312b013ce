"""Market checks, implied volatility, backtest and prices on arrival."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import functions as F

from optionframe import jobs
from optionframe.functions.parsing import usable_price
from optionframe.plans import market_checks


def _closed_form(side, spot, strike, rate, t, vol):
    sign, spread = (1 if side == "call" else -1), vol * math.sqrt(t)
    d1 = (math.log(spot / strike) + (rate + vol * vol / 2) * t) / spread
    cdf = NormalDist().cdf
    return sign * (spot * cdf(sign * d1) - strike * math.exp(-rate * t) * cdf(sign * (d1 - spread)))


def _contracts(spark, rows):
    """rows: (option_type, days to expiry, strike, iv, bid, ask); spot 100, rate 2%."""
    frame = spark.createDataFrame(
        [(1, i, *r) for i, r in enumerate(rows)],
        "request_id long, row_no long, option_type string, days int, strike double, iv double, bid double, ask double")
    return frame.selectExpr("*", "'AAA' ticker", "'S' contract_symbol", "date'2024-01-02' valuation_date",
                            "date_add(date'2024-01-02', days) expiry", "100.0D spot", "0.02D rate")


def test_implied_volatility_gives_the_price_back(spark):
    cases = [(side, days, strike, vol) for side in ("call", "put") for days in (1, 30, 700)
             for strike in (60.0, 100.0, 150.0) for vol in (0.05, 0.4, 2.5)]
    prices = [_closed_form(s, 100.0, k, 0.02, d / 365, v) for s, d, k, v in cases]
    rows = [(s, d, k, None, p - 0.001, p + 0.001) for (s, d, k, _), p in zip(cases, prices)]
    odd = [("call", 0, 90.0, 0.2, 10.0, 10.0), ("call", 30, 0.0, 0.2, 1.0, 1.0), ("put", 30, 100.0, 0.2, None, 1.0),
           ("put", 30, 100.0, 0.2, float("nan"), 1.0), ("call", 30, 100.0, 0.2, 150.0, 150.0)]
    got = sorted(market_checks.implied_volatilities(_contracts(spark, rows + odd)).collect(), key=lambda r: r.row_no)
    for r, (side, days, strike, _), price in zip(got, cases, prices):
        if r.implied_iv is None:
            assert min(abs(price - _closed_form(side, 100.0, strike, 0.02, days / 365, v)) for v in (0.001, 5.0)) < 1e-6
        else:
            assert abs(_closed_form(side, 100.0, strike, 0.02, days / 365, r.implied_iv) - price) < 1e-6
    assert [r.implied_iv for r in got[len(cases):]] == [None] * len(odd)


def test_market_price_check_verdicts(spark):
    rows = [("call", 0, 90.0, 0.2, 9.0, 11.0), ("call", 0, 90.0, 0.2, 11.0, 12.0), ("put", 0, 120.0, 0.2, 1.0, 2.0),
            ("put", 30, 120.0, None, 1.0, 2.0), ("put", 30, 120.0, 0.2, None, 2.0)]
    got = sorted(market_checks.market_price_check(_contracts(spark, rows)).collect(), key=lambda r: r.row_no)
    assert [(r.verdict, r.gap) for r in got] == [
        ("inside", 0.0), ("below_bid", -1.0), ("above_ask", 18.0), ("no_model", None), ("no_market", None)]


def test_backtest_equals_a_join_of_all_prices(spark, sf_small):
    prices = jobs.chain_valuation(spark, sf_small).where("price is not null")
    rates = jobs.request_parse(spark, sf_small).select("request_id", "rate")
    opens = {(r.ticker, r.quote_date): r.open for r in
             jobs.latest_open_quote(spark, sf_small).where(usable_price(F.col("open"))).collect()}
    groups: dict = {}
    for r in prices.join(rates, "request_id").collect():
        if (r.ticker, r.date) in opens:
            gain = opens[r.ticker, r.date] - r.strike
            payoff = math.exp(-r.rate * r.t) * max(0.0, gain if r.option_type == "call" else -gain)
            groups.setdefault((r.ticker, r.option_type, r.day), []).append((r.price, payoff))
    got = {(r.ticker, r.option_type, r.day): r for r in jobs.valuation_backtest(spark, sf_small).collect()}
    assert got.keys() == groups.keys() and groups
    for key, rows in groups.items():
        assert (got[key].prices, got[key].paid) == (len(rows), sum(p > 0 for _, p in rows))
        assert math.isclose(got[key].mean_gain, sum(p - v for v, p in rows) / len(rows), abs_tol=1e-9)


def test_price_on_arrival_uses_only_earlier_data(spark, sf_mid):
    key = ["request_id", "option_type", "row_no", "day"]
    arrival = jobs.chain_valuation_as_of(spark, sf_mid, n=20).cache()
    assert arrival.count() == arrival.select(*key).distinct().count() > 0
    received = spark.read.parquet(f"{sf_mid}/pricing_requests.parquet").select("request_id", "received_at").distinct()
    assert arrival.join(received, "request_id").where("fetched_at > received_at").count() == 0
    now = jobs.chain_valuation(spark, sf_mid, n=20).select(*key, "contract_symbol", F.col("price").alias("later"))
    inputs = jobs.matched_contracts(spark, sf_mid).selectExpr(
        "request_id", "option_type", "row_no", "spot s", "iv v", "strike k")
    same = arrival.join(now.drop("contract_symbol"), key).join(inputs, ["request_id", "option_type", "row_no"]).where(
        "spot <=> s and iv <=> v and strike <=> k")
    assert same.count() > 0 and same.where("not (price <=> later)").count() == 0
