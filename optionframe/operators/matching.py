"""Joining valid requests to market data.

A request needs a usable opening quote for its ticker on its valuation date
(the spot) and, for each side it asks for, chain rows at the requested expiry
or, failing that, at the next listed expiry.  Requests that lack either are
reported with a status instead of stopping the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import round_volatility
from optionframe.operators.intake import (
    PARSED_REQUESTS_SQL,
    VALIDATED_REQUESTS_SQL,
)
from optionframe.operators.market import CURRENT_CHAIN_SQL, LATEST_OPEN_QUOTE_SQL

SPOT_COLUMNS = ["request_id", "ticker", "valuation_date", "side", "rate", "requested_expiry", "spot"]

MATCH_COLUMNS = [
    "request_id", "option_type", "row_no", "ticker", "requested_expiry", "expiry",
    "contract_symbol", "strike", "iv",
]

CONTRACT_COLUMNS = [
    "request_id", "option_type", "row_no", "ticker", "valuation_date", "requested_expiry",
    "expiry", "contract_symbol", "strike", "iv", "spot", "rate",
]


def spot_join(valid: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Valid requests with the usable opening price of their ticker and day as spot.

    The current-quote table has one row per ticker-day, so each request
    matches at most once; requests without a usable quote drop out.
    """
    quotes = (latest_quotes.filter(F.col("usable"))
              .select("ticker", F.col("quote_date").alias("valuation_date"),
                      F.col("open").alias("spot")))
    return valid.join(quotes, on=["ticker", "valuation_date"], how="inner").select(*SPOT_COLUMNS)


def asked_sides(requests: DataFrame) -> DataFrame:
    """One row per request and side it asks for ('both' gives two)."""
    sides = (F.when(F.col("side") == "both", F.array(F.lit("call"), F.lit("put")))
             .otherwise(F.array(F.col("side"))))
    return requests.withColumn("option_type", F.explode(sides))


def listed_expiries(chain: DataFrame) -> DataFrame:
    """The expiries listed per ticker, day and side, in one ascending array ``listed``
    of (expiry, fetched_at).

    Of each expiry only the latest download counts, so the whole or the current
    chain give the same.  Only the keys of the chain are read, and the arrays
    hold a handful of expiries.
    """
    day = ["ticker", "valuation_date"]
    latest = (chain.groupBy("ticker", F.col("snapshot_date").alias("valuation_date"), "expiry", "option_type")
              .agg(F.max("fetched_at").alias("fetched_at"))
              .groupBy(*day, "expiry")
              .agg(F.max("fetched_at").alias("fetched_at"),
                   F.collect_list(F.struct("option_type", "fetched_at")).alias("_sides")))
    return (latest.select(*day, "expiry", "fetched_at", F.explode("_sides").alias("_side"))
            .filter(F.col("_side.fetched_at") == F.col("fetched_at"))
            .groupBy(*day, F.col("_side.option_type").alias("option_type"))
            .agg(F.array_sort(F.collect_list(F.struct("expiry", "fetched_at"))).alias("listed")))


def match_expiries(valid: DataFrame, chain: DataFrame) -> DataFrame:
    """The matched expiry of each valid request and asked side, with its latest download.

    It is the first expiry on or after the requested one that the ticker lists for
    the side on the valuation date.  Each request looks it up in the sorted
    array of its ticker-day, so the join never multiplies rows.
    """
    wanted = (asked_sides(valid.filter(F.col("ticker").isNotNull()))
              .select("request_id", "ticker", "valuation_date", "option_type", "requested_expiry"))
    fits = F.filter("listed", lambda x: x["expiry"] >= F.col("requested_expiry"))
    return (wanted.join(listed_expiries(chain), ["ticker", "valuation_date", "option_type"])
            .withColumn("_match", F.get(fits, F.lit(0)))
            .filter(F.col("_match").isNotNull())
            .select(*wanted.columns, "_match.expiry", "_match.fetched_at"))


def expiry_asof_join(matched: DataFrame, chain: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The chain rows of each matched expiry (``match_expiries`` of the same chain), copies once.

    ``keep`` names further chain columns to carry along.
    """
    group = ["ticker", "valuation_date", "option_type", "expiry", "fetched_at"]
    rows = (chain.withColumnRenamed("snapshot_date", "valuation_date")
            .select(*group, "row_no", "contract_symbol", "strike", "iv", *keep).distinct())
    return matched.join(rows, group).select(*MATCH_COLUMNS, *keep)


def unmatched_requests(valid: DataFrame, spots: DataFrame, matched: DataFrame) -> DataFrame:
    """Valid requests lacking market data: 'no_quote' first, then 'no_chain'.

    ``matched`` holds the matched expiries; chain rows aren't needed.
    A request that matches on at least one asked side is not listed.
    """
    base = valid.select("request_id", "ticker", "valuation_date", "side")
    quoted = spots.select("request_id")
    no_quote = base.join(quoted, "request_id", "left_anti").withColumn("status", F.lit("no_quote"))
    matched_ids = matched.select("request_id").distinct()
    no_chain = (base.join(quoted, "request_id", "left_semi")
                .join(matched_ids, "request_id", "left_anti")
                .withColumn("status", F.lit("no_chain")))
    return no_quote.unionByName(no_chain)


def expiries_by_side(matched: DataFrame) -> DataFrame:
    """Matched expiry per request and side, as call_expiry and put_expiry."""
    return (matched.groupBy("request_id")
            .agg(F.min(F.when(F.col("option_type") == "call", F.col("expiry"))).alias("call_expiry"),
                 F.min(F.when(F.col("option_type") == "put", F.col("expiry"))).alias("put_expiry")))


def request_intake(parsed: DataFrame, validated: DataFrame, unmatched: DataFrame,
                   matched: DataFrame) -> DataFrame:
    """Final outcome of every request: rejection, missing data, or ok with
    the matched expiry of each asked side."""
    missing = unmatched.select("request_id", F.col("status").alias("missing"))
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("missing").isNotNull(), F.col("missing"))
              .otherwise(F.lit("ok")))
    out = (validated
           .join(missing, "request_id", "left")
           .join(expiries_by_side(matched), "request_id", "left")
           .withColumn("status", status))
    ok = F.col("status") == "ok"
    return out.select(
        "request_id", "valuation_date", "ticker", "side", "rate", "requested_expiry", "status",
        F.when(ok, F.col("call_expiry")).alias("call_expiry"),
        F.when(ok, F.col("put_expiry")).alias("put_expiry"))


def matched_contracts(matches: DataFrame, spots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Contracts to value: every matched chain row of a quoted request, with
    spot, rate and volatility rounded as saved chains carried it."""
    quoted = spots.select("request_id", "valuation_date", "spot", "rate")
    return (matches.join(quoted, "request_id", "inner")
            .withColumn("iv", round_volatility(F.col("iv")))
            .select(*CONTRACT_COLUMNS, *keep))


# Reference SQL (DuckDB), used to test the matching operators.

VALID_REQUESTS_SQL = f"SELECT * FROM ({VALIDATED_REQUESTS_SQL}) AS v WHERE status = 'ok'"

# Valid requests with the usable current open of their ticker-day as spot.
SPOT_JOIN_SQL = f"""
SELECT v.request_id, v.ticker, v.valuation_date, v.side, v.rate, v.requested_expiry, q.open AS spot
FROM ({VALID_REQUESTS_SQL}) AS v
JOIN ({LATEST_OPEN_QUOTE_SQL}) AS q
  ON q.ticker = v.ticker AND q.quote_date = v.valuation_date AND q.usable
"""

# Chain rows at the first listed expiry on or after the requested one.
EXPIRY_ASOF_JOIN_SQL = f"""
WITH s AS (
  SELECT request_id, ticker, valuation_date, requested_expiry,
         unnest(CASE WHEN side = 'both' THEN ['call', 'put'] ELSE [side] END) AS option_type
  FROM ({VALID_REQUESTS_SQL}) AS v WHERE ticker IS NOT NULL),
c AS ({CURRENT_CHAIN_SQL}),
m AS (
  SELECT s.request_id, s.option_type, min(c.expiry) AS expiry
  FROM s JOIN c ON c.ticker = s.ticker AND c.snapshot_date = s.valuation_date
               AND c.option_type = s.option_type AND c.expiry >= s.requested_expiry
  GROUP BY s.request_id, s.option_type)
SELECT m.request_id, m.option_type, c.row_no, s.ticker, s.requested_expiry, m.expiry,
       c.contract_symbol, c.strike, c.iv
FROM m JOIN s ON s.request_id = m.request_id AND s.option_type = m.option_type
JOIN c ON c.ticker = s.ticker AND c.snapshot_date = s.valuation_date
      AND c.option_type = m.option_type AND c.expiry = m.expiry
"""

# Valid requests without a usable quote, then without any matched side.
UNMATCHED_REQUESTS_SQL = f"""
WITH v AS ({VALID_REQUESTS_SQL}), sp AS ({SPOT_JOIN_SQL}), mt AS ({EXPIRY_ASOF_JOIN_SQL})
SELECT request_id, ticker, valuation_date, side,
  CASE WHEN request_id NOT IN (SELECT request_id FROM sp) THEN 'no_quote' ELSE 'no_chain' END AS status
FROM v
WHERE request_id NOT IN (SELECT request_id FROM sp) OR request_id NOT IN (SELECT request_id FROM mt)
"""

# Final outcome per request with matched expiries per side.
REQUEST_INTAKE_SQL = f"""
WITH val AS ({VALIDATED_REQUESTS_SQL}), u AS ({UNMATCHED_REQUESTS_SQL}), mt AS ({EXPIRY_ASOF_JOIN_SQL}),
e AS (
  SELECT request_id, min(CASE WHEN option_type = 'call' THEN expiry END) AS call_expiry,
         min(CASE WHEN option_type = 'put' THEN expiry END) AS put_expiry
  FROM mt GROUP BY request_id),
f AS (
  SELECT val.*, CASE WHEN val.status <> 'ok' THEN val.status WHEN u.status IS NOT NULL THEN u.status
                     ELSE 'ok' END AS final_status
  FROM val LEFT JOIN u ON u.request_id = val.request_id)
SELECT f.request_id, f.valuation_date, f.ticker, f.side, f.rate, f.requested_expiry,
  f.final_status AS status,
  CASE WHEN f.final_status = 'ok' THEN e.call_expiry END AS call_expiry,
  CASE WHEN f.final_status = 'ok' THEN e.put_expiry END AS put_expiry
FROM f LEFT JOIN e ON e.request_id = f.request_id
"""

# Matched chain rows of quoted requests, with spot, rate and rounded volatility.
MATCHED_CONTRACTS_SQL = f"""
WITH sp AS ({SPOT_JOIN_SQL}), mt AS ({EXPIRY_ASOF_JOIN_SQL})
SELECT mt.request_id, mt.option_type, mt.row_no, mt.ticker, sp.valuation_date, mt.requested_expiry,
  mt.expiry, mt.contract_symbol, mt.strike,
  CASE WHEN isfinite(mt.iv) THEN CAST(round(CAST(CAST(mt.iv AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS iv,
  sp.spot, sp.rate
FROM mt JOIN sp ON sp.request_id = mt.request_id
"""

# Per ticker-day coverage of market data and requests.
MARKET_DATA_COVERAGE_SQL = f"""
WITH q AS ({LATEST_OPEN_QUOTE_SQL}), c AS ({CURRENT_CHAIN_SQL}),
k AS (SELECT ticker, quote_date AS day FROM open_quotes UNION SELECT ticker, snapshot_date FROM option_chain),
dl AS (SELECT ticker, snapshot_date AS day, count(DISTINCT fetched_at) AS n FROM option_chain GROUP BY ALL),
cur AS (SELECT ticker, snapshot_date AS day, count(*) AS n, count(DISTINCT expiry) AS ex FROM c GROUP BY ALL),
rq AS (SELECT ticker, valuation_date AS day, count(DISTINCT request_id) AS n
       FROM ({PARSED_REQUESTS_SQL}) AS p WHERE ticker IS NOT NULL GROUP BY ALL)
SELECT k.ticker, k.day, coalesce(q.usable, false) AS has_quote, coalesce(dl.n, 0) AS downloads,
  coalesce(cur.n, 0) AS current_rows, coalesce(cur.ex, 0) AS expiries, coalesce(rq.n, 0) AS requests
FROM k
LEFT JOIN q ON q.ticker = k.ticker AND q.quote_date = k.day
LEFT JOIN dl ON dl.ticker = k.ticker AND dl.day = k.day
LEFT JOIN cur ON cur.ticker = k.ticker AND cur.day = k.day
LEFT JOIN rq ON rq.ticker = k.ticker AND rq.day = k.day
"""
