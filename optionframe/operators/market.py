"""Market data: the current opening quote per ticker-day and the current
option chain per ticker, day and expiry.

Quotes are republished when the feed corrects them, and chains are downloaded
again during the day.  Both are reduced with aggregations (which combine
partially before the shuffle) rather than windows, so a hot ticker does not
put all of its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import is_finite, round_volatility, usable_price

QUOTE_COLUMNS = ["ticker", "quote_date", "open", "published_at", "source", "revisions", "usable"]

CHAIN_COLUMNS = [
    "ticker", "snapshot_date", "fetched_at", "option_type", "row_no", "contract_symbol",
    "expiry", "strike", "iv", "last_price", "bid", "ask", "volume", "open_interest",
]

# Rows equal in these columns are copies of one chain row.
CHAIN_ROW_KEY = ["ticker", "fetched_at", "option_type", "row_no"]


def _quote_days(quotes: DataFrame) -> DataFrame:
    """One row per ticker-day: the latest published row and some history."""
    latest = F.max_by(F.struct("open", "published_at", "source"), "published_at")
    return (quotes.groupBy("ticker", "quote_date")
            .agg(latest.alias("latest"),
                 F.count_distinct("published_at").alias("revisions"),
                 F.bool_or(usable_price(F.col("open"))).alias("any_usable"))
            .select("ticker", "quote_date", "latest.open", "latest.published_at", "latest.source",
                    "revisions", "any_usable"))


def latest_open_quote(quotes: DataFrame) -> DataFrame:
    """The current opening quote per ticker and trading day.

    The row with the greatest ``published_at`` wins; ``revisions`` counts the
    distinct publication times and ``usable`` says whether the open is a
    finite number above zero.
    """
    return (_quote_days(quotes)
            .withColumn("usable", usable_price(F.col("open")))
            .select(*QUOTE_COLUMNS))


def quote_quarantine(quotes: DataFrame) -> DataFrame:
    """Ticker-days whose current open cannot serve as a spot price.

    ``reason`` is 'missing' for NULL or NaN, else 'not_positive'.
    ``earlier_usable`` flags a correction that replaced a good open with a
    bad one: every row of the day other than the latest was published
    earlier, so any usable row at all was an earlier one.
    """
    o = F.col("open")
    return (_quote_days(quotes)
            .filter(~usable_price(o))
            .select("ticker", "quote_date", "open",
                    F.when(o.isNull() | F.isnan(o), F.lit("missing"))
                    .otherwise(F.lit("not_positive")).alias("reason"),
                    F.coalesce(F.col("any_usable"), F.lit(False)).alias("earlier_usable")))


def chain_latest_snapshot(chain: DataFrame) -> DataFrame:
    """The current chain.

    For each ticker, snapshot day and expiry only the rows of the latest
    download are kept (a re-download replaces the whole earlier list for that
    expiry), and repeated copies of a row count once.  Bad values are kept;
    ``chain_quarantine`` reports them.
    """
    group = ["ticker", "snapshot_date", "expiry"]
    latest = chain.groupBy(*group).agg(F.max("fetched_at").alias("fetched_at"))
    current = chain.join(latest, on=group + ["fetched_at"], how="left_semi")
    return current.select(*CHAIN_COLUMNS).distinct()


def chain_reason(c=F.col):
    """First reason a chain row cannot be priced, else NULL."""
    iv, strike = c("iv"), c("strike")
    return (F.when(iv.isNull() | F.isnan(iv), F.lit("iv_missing"))
            .when((iv < 0) | (iv == F.lit(float("inf"))), F.lit("iv_negative"))
            .when(strike <= 0, F.lit("strike_not_positive"))
            .when(~F.coalesce(c("option_type").isin("call", "put"), F.lit(False)), F.lit("unknown_type")))


def chain_quarantine(current: DataFrame) -> DataFrame:
    """Rows of the current chain that cannot be priced, with the first reason.

    A volatility of 0 is valid, and one above 3 is not flagged.
    """
    return (current.withColumn("reason", chain_reason())
            .filter(F.col("reason").isNotNull())
            .select("ticker", "snapshot_date", "expiry", "option_type", "row_no",
                    "contract_symbol", "strike", "iv", "reason"))


def chain_side_filter(current: DataFrame, option_type: str) -> DataFrame:
    """Only the calls, or only the puts, of the current chain."""
    if option_type not in ("call", "put"):
        raise ValueError(f"option_type must be 'call' or 'put', not {option_type!r}")
    return (current.filter(F.col("option_type") == option_type)
            .select("ticker", "snapshot_date", "option_type", "row_no", "expiry", "strike", "iv"))


def chain_project(current: DataFrame) -> DataFrame:
    """The pricing columns of the current chain, volatility at four decimals.

    Saved chains carried volatility with four decimals, so prices are made
    from the rounded value.  Non-finite volatility becomes NULL; negative and
    very large values are kept.
    """
    return current.select("ticker", "snapshot_date", "option_type", "row_no", "contract_symbol",
                          "expiry", "strike", round_volatility(F.col("iv")).alias("iv"))


def chain_count(current: DataFrame) -> DataFrame:
    """Contracts, distinct strikes and bad volatilities per ticker, day, side and expiry."""
    iv = F.col("iv")
    bad_iv = ~is_finite(iv) | (iv < 0)
    return (current.groupBy("ticker", "snapshot_date", "option_type", "expiry")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count_distinct("strike").alias("strikes"),
                 F.sum(bad_iv.cast("long")).alias("bad_iv")))


def market_data_coverage(quotes: DataFrame, chain: DataFrame, current: DataFrame,
                         parsed_requests: DataFrame) -> DataFrame:
    """Per ticker and day: is there a usable quote, how many downloads, current
    rows and expiries, and how many requests (of any status) need it.

    The four sources are tagged, unioned and aggregated once, so the whole
    report costs a single shuffle on (ticker, day).
    """
    zero = F.lit(0).cast("long")
    false = F.lit(False)
    quote_days = (latest_open_quote(quotes)
                  .select("ticker", F.col("quote_date").alias("day"),
                          F.lit(True).alias("listed"), F.col("usable").alias("has_quote"),
                          zero.alias("downloads"), zero.alias("current_rows"),
                          zero.alias("expiries"), zero.alias("requests")))
    downloads = (chain.groupBy("ticker", F.col("snapshot_date").alias("day"))
                 .agg(F.count_distinct("fetched_at").alias("downloads"))
                 .select("ticker", "day", F.lit(True).alias("listed"), false.alias("has_quote"),
                         "downloads", zero.alias("current_rows"), zero.alias("expiries"),
                         zero.alias("requests")))
    current_days = (current.groupBy("ticker", F.col("snapshot_date").alias("day"))
                    .agg(F.count(F.lit(1)).alias("current_rows"),
                         F.count_distinct("expiry").alias("expiries"))
                    .select("ticker", "day", false.alias("listed"), false.alias("has_quote"),
                            zero.alias("downloads"), "current_rows", "expiries",
                            zero.alias("requests")))
    request_days = (parsed_requests.filter(F.col("ticker").isNotNull())
                    .groupBy("ticker", F.col("valuation_date").alias("day"))
                    .agg(F.count_distinct("request_id").alias("requests"))
                    .select("ticker", "day", false.alias("listed"), false.alias("has_quote"),
                            zero.alias("downloads"), zero.alias("current_rows"),
                            zero.alias("expiries"), "requests"))
    tagged = quote_days.unionByName(downloads).unionByName(current_days).unionByName(request_days)
    return (tagged.groupBy("ticker", "day")
            .agg(F.bool_or("listed").alias("listed"),
                 F.bool_or("has_quote").alias("has_quote"),
                 F.sum("downloads").alias("downloads"),
                 F.sum("current_rows").alias("current_rows"),
                 F.sum("expiries").alias("expiries"),
                 F.sum("requests").alias("requests"))
            .filter(F.col("listed"))
            .select("ticker", "day", "has_quote", "downloads", "current_rows", "expiries", "requests"))


# Reference SQL (DuckDB) for the current quote per ticker-day.
LATEST_OPEN_QUOTE_SQL = """
SELECT ticker, quote_date,
  arg_max(open, published_at) AS open, max(published_at) AS published_at,
  arg_max(source, published_at) AS source,
  count(DISTINCT published_at) AS revisions,
  coalesce(isfinite(arg_max(open, published_at)) AND arg_max(open, published_at) > 0, false) AS usable
FROM open_quotes GROUP BY ticker, quote_date
"""

# Reference SQL (DuckDB) for ticker-days whose current quote is unusable.
QUOTE_QUARANTINE_SQL = """
WITH d AS (
  SELECT ticker, quote_date, arg_max(open, published_at) AS open,
         coalesce(bool_or(isfinite(open) AND open > 0), false) AS any_usable
  FROM open_quotes GROUP BY ticker, quote_date)
SELECT ticker, quote_date, open,
  CASE WHEN open IS NULL OR isnan(open) THEN 'missing' ELSE 'not_positive' END AS reason,
  any_usable AS earlier_usable
FROM d WHERE NOT coalesce(isfinite(open) AND open > 0, false)
"""

# Reference SQL (DuckDB) for the current chain.
CURRENT_CHAIN_SQL = """
SELECT DISTINCT ON (ticker, fetched_at, option_type, row_no) c.*
FROM option_chain c
WHERE fetched_at = (SELECT max(fetched_at) FROM option_chain m
                    WHERE m.ticker = c.ticker AND m.snapshot_date = c.snapshot_date
                      AND m.expiry = c.expiry)
"""

# Reference SQL (DuckDB) for unpriceable rows of the current chain.
CHAIN_QUARANTINE_SQL = f"""
WITH c AS ({CURRENT_CHAIN_SQL}),
r AS (
  SELECT *, CASE WHEN iv IS NULL OR isnan(iv) THEN 'iv_missing'
                 WHEN iv < 0 OR iv = 'inf'::DOUBLE THEN 'iv_negative'
                 WHEN strike <= 0 THEN 'strike_not_positive'
                 WHEN NOT coalesce(option_type IN ('call', 'put'), false) THEN 'unknown_type' END AS reason
  FROM c)
SELECT ticker, snapshot_date, expiry, option_type, row_no, contract_symbol, strike, iv, reason
FROM r WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for the calls of the current chain.
CHAIN_CALLS_SQL = f"""
WITH c AS ({CURRENT_CHAIN_SQL})
SELECT ticker, snapshot_date, option_type, row_no, expiry, strike, iv FROM c WHERE option_type = 'call'
"""

# Reference SQL (DuckDB) for the projected current chain.
CHAIN_PROJECT_SQL = f"""
WITH c AS ({CURRENT_CHAIN_SQL})
SELECT ticker, snapshot_date, option_type, row_no, contract_symbol, expiry, strike,
  CASE WHEN isfinite(iv) THEN CAST(round(CAST(CAST(iv AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS iv
FROM c
"""

# Reference SQL (DuckDB) for contract counts of the current chain.
CHAIN_COUNT_SQL = f"""
WITH c AS ({CURRENT_CHAIN_SQL})
SELECT ticker, snapshot_date, option_type, expiry, count(*) AS contracts,
  count(DISTINCT strike) AS strikes,
  sum(CASE WHEN iv IS NULL OR NOT isfinite(iv) OR iv < 0 THEN 1 ELSE 0 END) AS bad_iv
FROM c GROUP BY ticker, snapshot_date, option_type, expiry
"""
