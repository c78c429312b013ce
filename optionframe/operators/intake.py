"""Intake of typed pricing requests and hand-entered contracts.

Requests arrive as text typed by users: tickers in any case with stray white
space, rates in percent, expiries as day-month-year.  ``parse_requests`` types
them, ``validate_requests`` gives each a status, and ``spec_intake`` does the
same for hand-entered contracts.  Repeated copies of a row count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import (
    parse_decimal,
    parse_dmy_date,
    strip_space,
    utc_date,
)

SIDES = ("call", "put")

PARSED_REQUEST_COLUMNS = [
    "request_id", "requested_at", "valuation_date", "ticker", "side", "rate", "requested_expiry",
]

VALIDATED_REQUEST_COLUMNS = [
    "request_id", "valuation_date", "ticker", "side", "rate", "requested_expiry", "status",
]


def normalise_ticker(c):
    """Trimmed, upper-cased symbol; empty text becomes NULL."""
    t = F.upper(strip_space(c))
    return F.when(t != "", t)


def normalise_side(c):
    """'call' or 'put' as typed; NULL or 'both' asks for both; anything else is NULL."""
    s = F.lower(strip_space(c))
    return (F.when(c.isNull(), F.lit("both"))
            .when(s.isin("call", "put", "both"), s))


def parse_request_rows(raw: DataFrame) -> DataFrame:
    """Typed fields of each request row, without removing repeated copies.

    The valuation date is the UTC date on which the request was made.
    """
    return raw.select(
        "request_id",
        "requested_at",
        utc_date(F.col("requested_at")).alias("valuation_date"),
        normalise_ticker(F.col("ticker")).alias("ticker"),
        normalise_side(F.col("side")).alias("side"),
        (parse_decimal(F.col("rate_pct")) / 100.0).alias("rate"),
        parse_dmy_date(F.col("expiry_text")).alias("requested_expiry"),
    )


def parse_requests(raw: DataFrame) -> DataFrame:
    """One typed row per distinct request id (repeated copies count once)."""
    return parse_request_rows(raw.dropDuplicates(["request_id"]))


def request_status(c=F.col) -> "F.Column":
    """First failing check: bad_rate, bad_date, expired, bad_side; else ok."""
    return (F.when(c("rate").isNull(), F.lit("bad_rate"))
            .when(c("requested_expiry").isNull(), F.lit("bad_date"))
            .when(c("requested_expiry") < c("valuation_date"), F.lit("expired"))
            .when(c("side").isNull(), F.lit("bad_side"))
            .otherwise(F.lit("ok")))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Parsed requests with their status.

    Negative rates pass, and so does an expiry on the valuation date (it just
    yields no prices later).  A NULL ticker passes here and fails matching.
    """
    return parsed.withColumn("status", request_status()).select(*VALIDATED_REQUEST_COLUMNS)


def valid_requests(validated: DataFrame) -> DataFrame:
    """Requests whose status is ok."""
    return validated.filter(F.col("status") == "ok")


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Requests rejected at validation, with their status."""
    return validated.filter(F.col("status") != "ok")


SPEC_COLUMNS = [
    "spec_id", "ticker", "option_type", "spot", "strike", "iv", "rate",
    "start_date", "expiry_date", "days", "status",
]


def spec_intake(specs: DataFrame) -> DataFrame:
    """Type and check hand-entered contracts.

    Percents become fractions (a percent typed as a fraction is left alone),
    ``days`` counts calendar days to expiry, and ``status`` is the first of
    bad_type, no_days, bad_inputs that applies, else ok.  Rows with bad inputs
    are still valued later, with NULL prices.
    """
    option_type = F.lower(strip_space(F.col("option_type")))
    days = F.datediff(F.col("expiry_date"), F.col("start_date"))
    spot, strike, iv = F.col("spot"), F.col("strike"), F.col("iv")
    bad_inputs = (
        spot.isNull() | F.isnan(spot) | (spot <= 0)
        | strike.isNull() | F.isnan(strike) | (strike <= 0)
        | iv.isNull() | F.isnan(iv) | (iv < 0)
    )
    typed = (specs.dropDuplicates(["spec_id"])
             .select(
                 "spec_id",
                 F.upper(strip_space(F.col("ticker"))).alias("ticker"),
                 option_type.alias("option_type"),
                 "spot",
                 "strike",
                 (F.col("iv_pct") / 100.0).alias("iv"),
                 (F.col("rate_pct") / 100.0).alias("rate"),
                 "start_date",
                 "expiry_date",
                 days.alias("days"),
             ))
    status = (F.when(~F.coalesce(F.col("option_type").isin(*SIDES), F.lit(False)), F.lit("bad_type"))
              .when(F.col("days") < 1, F.lit("no_days"))
              .when(bad_inputs, F.lit("bad_inputs"))
              .otherwise(F.lit("ok")))
    return typed.withColumn("status", status).select(*SPEC_COLUMNS)


def valuable_specs(specs: DataFrame) -> DataFrame:
    """Specs that get prices: status ok, or bad_inputs (valued as NULL)."""
    return specs.filter(F.col("status").isin("ok", "bad_inputs"))


# Reference SQL (DuckDB) for the typed requests, used to test parse_requests.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

PARSED_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM pricing_requests),
t AS (
  SELECT *, trim(rate_pct, {_WS}) AS rate_t, trim(expiry_text, {_WS}) AS exp_t,
         lower(trim(side, {_WS})) AS side_t FROM r)
SELECT request_id, requested_at,
  DATE '1970-01-01' + CAST(floor(epoch_us(requested_at) / 86400000000) AS INTEGER) AS valuation_date,
  nullif(upper(trim(ticker, {_WS})), '') AS ticker,
  CASE WHEN side IS NULL THEN 'both' WHEN side_t IN ('call', 'put', 'both') THEN side_t END AS side,
  CASE WHEN regexp_full_match(rate_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(rate_t AS DOUBLE)) THEN try_cast(rate_t AS DOUBLE) / 100 END AS rate,
  CASE WHEN regexp_full_match(exp_t, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
       THEN try_cast(printf('%04d-%02d-%02d',
              CAST(regexp_extract(exp_t, '^([0-9]+)-([0-9]+)-([0-9]+)$', 3) AS INTEGER),
              CAST(regexp_extract(exp_t, '^([0-9]+)-([0-9]+)-([0-9]+)$', 2) AS INTEGER),
              CAST(regexp_extract(exp_t, '^([0-9]+)-([0-9]+)-([0-9]+)$', 1) AS INTEGER)) AS DATE)
  END AS requested_expiry
FROM t
"""

# Reference SQL (DuckDB) for request statuses, used to test validate_requests.
VALIDATED_REQUESTS_SQL = f"""
WITH p AS ({PARSED_REQUESTS_SQL})
SELECT request_id, valuation_date, ticker, side, rate, requested_expiry,
  CASE WHEN rate IS NULL THEN 'bad_rate'
       WHEN requested_expiry IS NULL THEN 'bad_date'
       WHEN requested_expiry < valuation_date THEN 'expired'
       WHEN side IS NULL THEN 'bad_side'
       ELSE 'ok' END AS status
FROM p
"""

# Reference SQL (DuckDB) for typed hand-entered contracts, used to test spec_intake.
SPEC_INTAKE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (spec_id) * FROM contract_specs),
t AS (
  SELECT spec_id, upper(trim(ticker, {_WS})) AS ticker, lower(trim(option_type, {_WS})) AS option_type,
         spot, strike, iv_pct / 100 AS iv, rate_pct / 100 AS rate, start_date, expiry_date,
         CAST(expiry_date - start_date AS INTEGER) AS days
  FROM s)
SELECT *,
  CASE WHEN NOT coalesce(option_type IN ('call', 'put'), false) THEN 'bad_type'
       WHEN days < 1 THEN 'no_days'
       WHEN spot IS NULL OR isnan(spot) OR spot <= 0 OR isnan(strike) OR strike <= 0
            OR iv IS NULL OR isnan(iv) OR iv < 0 THEN 'bad_inputs'
       ELSE 'ok' END AS status
FROM t
"""
