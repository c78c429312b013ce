"""Re-valuing requests after late market data.

A request is first priced as soon as it has arrived and its first quote and
first download with a fitting expiry exist.  Later, a quote correction or a
chain re-download for its ticker and valuation date may arrive.  This job finds
such requests and prices them twice: with the market data of the first pricing
and with all data now known.  Draws are those of the chain valuation, so the
later price equals it, and the change of a row that keeps its place in the
chain reflects the data alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import usable_price
from optionframe.operators import intake, market, matching
from optionframe.operators.as_of import contracts_as_of
from optionframe.operators.horizon import horizon_expand
from optionframe.operators.valuation import value_independent

LATE_KEY = ["request_id", "option_type", "contract_symbol", "variation_no", "day"]
LATE_COLUMNS = ["request_id", "ticker", "valuation_date", "received_at", "reason", "option_type",
                "contract_symbol", "strike", "day", "date", "price_before", "price_after", "change"]


def _late_requests(valid: DataFrame, quotes: DataFrame, chain: DataFrame) -> DataFrame:
    """Valid requests with a quote or a download for their ticker-day newer than their first pricing, as ``priced_at``."""
    last_quote = (quotes.groupBy("ticker", F.col("quote_date").alias("valuation_date"))
                  .agg(F.min(F.when(usable_price(F.col("open")), F.col("published_at"))).alias("first_published"),
                       F.max("published_at").alias("last_published")))
    expiries = (chain.groupBy("ticker", F.col("snapshot_date").alias("valuation_date"), "expiry")
                .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")))
    fetched = (valid.select("request_id", "ticker", "valuation_date", "requested_expiry")
               .join(expiries, ["ticker", "valuation_date"]).filter(F.col("expiry") >= F.col("requested_expiry"))
               .groupBy("request_id").agg(F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched")))
    late = (valid.join(last_quote, ["ticker", "valuation_date"])
            .join(fetched, "request_id")
            .filter(F.col("first_published").isNotNull())
            .withColumn("priced_at", F.greatest("received_at", "first_published", "first_fetched"))
            .withColumn("quote_late", F.col("last_published") > F.col("priced_at"))
            .withColumn("chain_late", F.col("last_fetched") > F.col("priced_at"))
            .filter(F.col("quote_late") | F.col("chain_late")))
    reason = (F.when(F.col("quote_late") & F.col("chain_late"), F.lit("quote_correction+chain_redownload"))
              .when(F.col("quote_late"), F.lit("quote_correction"))
              .otherwise(F.lit("chain_redownload")))
    return late.withColumn("reason", reason).drop(
        "first_published", "last_published", "first_fetched", "last_fetched", "quote_late", "chain_late")


def _price(contracts: DataFrame, n: int, seed: int) -> DataFrame:
    grid = horizon_expand(contracts, include_expiry=False, keep=["contract_symbol"])
    return value_independent(grid, n, seed).select(*LATE_KEY, "strike", "date", "price")


def late_data_revaluation(raw_requests: DataFrame, quotes: DataFrame, chain: DataFrame,
                          n: int = 100, seed: int = 0) -> DataFrame:
    """Prices when first priced and with all data, for requests whose market data changed later."""
    parsed = intake.parse_requests(raw_requests)
    received = raw_requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    valid = (intake.valid_requests(intake.validate_requests(parsed))
             .join(received, "request_id"))
    late = _late_requests(valid, quotes, chain)

    before = _price(contracts_as_of(late, quotes, chain), n, seed)
    late_valid = late.select(*intake.VALIDATED_REQUEST_COLUMNS)
    spots_now = matching.spot_join(late_valid, market.latest_open_quote(quotes))
    matches_now = matching.expiry_asof_join(matching.match_expiries(late_valid, chain), chain)
    after = _price(matching.matched_contracts(matches_now, spots_now), n, seed)

    both = (before.withColumnRenamed("price", "price_before")
            .join(after.withColumnRenamed("price", "price_after"), LATE_KEY, "full_outer")
            .select(*LATE_KEY,
                    F.coalesce(before["strike"], after["strike"]).alias("strike"),
                    F.coalesce(before["date"], after["date"]).alias("date"),
                    "price_before", "price_after"))
    info = late.select("request_id", "ticker", "valuation_date", "received_at", "reason")
    return (both.join(info, "request_id")
            .withColumn("change", F.col("price_after") - F.col("price_before"))
            .select(*LATE_COLUMNS))
