"""Holding prices against the market: quoted prices, implied volatility, and
what options would have paid at maturity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import is_finite
from optionframe.functions.pricing import discount, implied_volatility, side_sign, with_black_scholes
from optionframe.operators.horizon import DAYS_PER_YEAR, horizon_expand
from optionframe.operators.valuation import value_independent

CHECK_COLUMNS = ["request_id", "option_type", "row_no", "ticker", "contract_symbol", "expiry", "strike",
                 "bid", "ask", "model_price", "verdict", "gap"]
IMPLIED_COLUMNS = ["request_id", "option_type", "row_no", "ticker", "contract_symbol", "expiry", "strike",
                   "t", "mid", "iv", "implied_iv"]


def _years_to_expiry() -> Column:
    """Year fraction to the matched expiry, the one the market quotes."""
    return F.datediff("expiry", "valuation_date") / F.lit(DAYS_PER_YEAR)


def market_price_check(contracts: DataFrame) -> DataFrame:
    """Closed-form price of each contract against its market bid and ask.

    ``contracts`` are matched contracts with ``bid`` and ``ask``.  ``gap`` is
    how far the model price lies outside the quoted prices, 0 within them.
    """
    model, bid, ask = F.col("model_price"), F.col("bid"), F.col("ask")
    quoted = bid.isNotNull() & ask.isNotNull() & ~F.isnan(bid) & ~F.isnan(ask)
    verdict = (F.when(model.isNull(), "no_model").when(~quoted, "no_market")
               .when(model < bid, "below_bid").when(model > ask, "above_ask").otherwise("inside"))
    gap = (F.when(F.col("verdict") == "below_bid", model - bid)
           .when(F.col("verdict") == "above_ask", model - ask)
           .when(F.col("verdict") == "inside", F.lit(0.0)))
    return (with_black_scholes(contracts.withColumn("t", _years_to_expiry()), "model_price")
            .withColumn("verdict", verdict).withColumn("gap", gap).select(*CHECK_COLUMNS))


def implied_volatilities(contracts: DataFrame) -> DataFrame:
    """The volatility that the middle of each contract's bid and ask implies.

    NULL without a finite bid and ask, on the expiry day, or when no
    volatility in the searched range gives that price.
    """
    bid, ask = F.col("bid"), F.col("ask")
    implied = implied_volatility(F.col("mid"), F.col("spot"), F.col("strike"), F.col("rate"), F.col("t"),
                                 side_sign(F.col("option_type")))
    return (contracts.withColumn("t", _years_to_expiry())
            .withColumn("mid", F.when(is_finite(bid) & is_finite(ask), (bid + ask) / 2))
            .withColumn("implied_iv", implied).select(*IMPLIED_COLUMNS))


def valuation_backtest(contracts: DataFrame, latest_quotes: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Mean chain-valuation price against the mean discounted payoff at maturity.

    One row per ticker, side and days to maturity.  Days without a usable
    opening quote are left out before pricing; a row's draws depend on its
    key alone, so prices are those of the chain valuation.
    """
    opens = latest_quotes.filter("usable").select("ticker", F.col("quote_date").alias("date"),
                                                  F.col("open").alias("open_at_maturity"))
    grid = horizon_expand(contracts, include_expiry=False, keep=["ticker"]).join(opens, ["ticker", "date"])
    gain = side_sign(F.col("option_type")) * (F.col("open_at_maturity") - F.col("strike"))
    payoff = discount(F.col("rate"), F.col("t")) * F.greatest(F.lit(0.0), gain)
    return (value_independent(grid, n, seed).filter(F.col("price").isNotNull()).withColumn("payoff", payoff)
            .groupBy("ticker", "option_type", "day")
            .agg(F.count(F.lit(1)).alias("prices"), F.count_if(F.col("payoff") > 0).alias("paid"),
                 F.avg("price").alias("mean_price"), F.avg("payoff").alias("mean_payoff"))
            .withColumn("mean_gain", F.col("mean_payoff") - F.col("mean_price")))
