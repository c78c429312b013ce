"""Contracts to value as they stood at a given time for each request.

Market data is found at the granularity of publications: the publication times
of quotes and the (ticker, day, expiry) downloads meet the requests in the
range conditions, and only the chosen downloads are joined back to chain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import round_volatility, usable_price
from optionframe.operators.matching import asked_sides


def spots_as_of(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Spot of each request from the quotes published by its ``priced_at``."""
    rows = (requests.select("request_id", "ticker", "valuation_date", "priced_at")
            .join(quotes.select("ticker", F.col("quote_date").alias("valuation_date"), "open", "published_at"),
                  ["ticker", "valuation_date"])
            .filter(F.col("published_at") <= F.col("priced_at")))
    latest = rows.groupBy("request_id").agg(F.max_by("open", "published_at").alias("spot"))
    return latest.filter(usable_price(F.col("spot")))


def downloads_as_of(requests: DataFrame, chain: DataFrame) -> DataFrame:
    """Matched expiry and its download for each request and asked side.

    Of each expiry only the latest download by ``priced_at`` counts; the first
    such expiry on or after the requested one that lists the side is taken.
    """
    downloads = (chain.groupBy("ticker", F.col("snapshot_date").alias("valuation_date"), "expiry", "fetched_at")
                 .agg(F.collect_set("option_type").alias("sides")))
    latest = (requests.select("request_id", "ticker", "valuation_date", "requested_expiry", "priced_at")
              .join(downloads, ["ticker", "valuation_date"])
              .filter((F.col("fetched_at") <= F.col("priced_at")) & (F.col("expiry") >= F.col("requested_expiry")))
              .groupBy("request_id", "ticker", "valuation_date", "expiry")
              .agg(F.max("fetched_at").alias("fetched_at"), F.max_by("sides", "fetched_at").alias("sides")))
    return (latest.join(asked_sides(requests).select("request_id", "option_type"), "request_id")
            .filter(F.array_contains("sides", F.col("option_type")))
            .groupBy("request_id", "ticker", "valuation_date", "option_type")
            .agg(F.min("expiry").alias("expiry"), F.min_by("fetched_at", "expiry").alias("fetched_at")))


def contracts_as_of(requests: DataFrame, quotes: DataFrame, chain: DataFrame) -> DataFrame:
    """Contracts to value from the market data known at each request's ``priced_at``.

    Like ``matching.matched_contracts``, with the download time ``fetched_at``
    of each row.  Later market data never changes the result.
    """
    rows = chain.select("ticker", F.col("snapshot_date").alias("valuation_date"), "option_type", "expiry",
                        "fetched_at", "row_no", "contract_symbol", "strike", "iv").distinct()
    return (downloads_as_of(requests, chain)
            .join(rows, ["ticker", "valuation_date", "option_type", "expiry", "fetched_at"])
            .join(spots_as_of(requests, quotes), "request_id")
            .join(requests.select("request_id", "requested_expiry", "rate"), "request_id")
            .withColumn("iv", round_volatility(F.col("iv"))))
