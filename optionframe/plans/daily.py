"""The chain valuation run one valuation date at a time.

Prices and request outcomes are written partitioned by valuation date, and
each date is replaced as a whole (dynamic partition overwrite), so
re-running a date replaces only that date.  Dates are processed in order in
groups of ``dates_per_job``; after a group commits its dates are recorded in
``progress``, so a stopped run resumes at the first unfinished date.  Each
group reads only its own days: the request-time range, quote dates and chain
snapshot dates are pushed down to the scans.

Draws are keyed by the seed and each row's key, so the union over dates
equals the chain valuation over the whole input, price for price, however
the dates are split into runs.

Each written date also gets one row without a request id, so that a date which
has no prices any more is replaced too.  ``read_daily_prices`` leaves it out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionframe.functions.parsing import utc_date
from optionframe.operators import intake, market, matching
from optionframe.plans.chain import chain_valuation
from optionframe.sinks.tables import path_exists
from optionframe.sources.tables import read_table

DAILY_COLUMNS = ["valuation_date", "request_id", "ticker", "option_type", "row_no",
                 "contract_symbol", "strike", "variation_no", "day", "date", "price"]


def _dates_in(spark: SparkSession, raw: DataFrame, first: dt.date | None,
              last: dt.date | None) -> list[dt.date]:
    """Distinct valuation dates of the requests in [first, last] (a calendar's worth)."""
    days = raw.select(utc_date(F.col("requested_at")).alias("d")).distinct()
    if first is not None:
        days = days.filter(F.col("d") >= F.lit(first))
    if last is not None:
        days = days.filter(F.col("d") <= F.lit(last))
    return sorted(r.d for r in days.collect())


def _finished(spark: SparkSession, out_dir: str) -> set[dt.date]:
    path = f"{out_dir}/progress"
    if not path_exists(spark, path):
        return set()
    return {r.valuation_date for r in spark.read.parquet(path).select("valuation_date").collect()}


def _write_by_date(df: DataFrame, path: str, dates: list[dt.date]) -> None:
    marks = df.sparkSession.createDataFrame([(d,) for d in dates], "valuation_date date")
    (df.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("valuation_date").parquet(path))


def value_dates(spark: SparkSession, data_dir: str, out_dir: str, dates: list[dt.date],
                n: int = 100, seed: int = 0) -> None:
    """Value the requests of ``dates`` and write their partitions."""
    lo = dt.datetime.combine(min(dates), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(max(dates) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    raw = (read_table(spark, data_dir, "pricing_requests")
           .filter((F.col("requested_at") >= F.lit(lo)) & (F.col("requested_at") < F.lit(hi))))
    parsed = intake.parse_requests(raw).filter(F.col("valuation_date").isin(*dates))
    quotes = read_table(spark, data_dir, "open_quotes").filter(F.col("quote_date").isin(*dates))
    chain = read_table(spark, data_dir, "option_chain").filter(F.col("snapshot_date").isin(*dates))
    validated = intake.validate_requests(parsed)
    valid = intake.valid_requests(validated)
    spots = matching.spot_join(valid, market.latest_open_quote(quotes))
    matched = matching.match_expiries(valid, chain)
    unmatched = matching.unmatched_requests(valid, spots, matched)
    outcomes = matching.request_intake(parsed, validated, unmatched, matched)
    _write_by_date(outcomes, f"{out_dir}/outcomes", dates)
    prices = chain_valuation(matching.matched_contracts(matching.expiry_asof_join(matched, chain), spots), n, seed)
    daily = prices.withColumn("valuation_date", F.date_sub(F.col("date"), F.col("day")))
    _write_by_date(daily.select(*DAILY_COLUMNS), f"{out_dir}/prices", dates)
    spark.createDataFrame([(d,) for d in dates], "valuation_date date").write.mode(
        "append").parquet(f"{out_dir}/progress")


def run_daily_chain_valuation(spark: SparkSession, data_dir: str, out_dir: str,
                              first_date: dt.date | None = None, last_date: dt.date | None = None,
                              n: int = 100, seed: int = 0, dates_per_job: int = 16,
                              redo: bool = False) -> DataFrame:
    """Value every valuation date in range that is not finished yet (all with ``redo``)."""
    raw = read_table(spark, data_dir, "pricing_requests")
    dates = _dates_in(spark, raw, first_date, last_date)
    done = _finished(spark, out_dir)
    if redo:  # dates that have lost all their requests are emptied
        todo = sorted({*dates, *(d for d in done if (first_date or d) <= d <= (last_date or d))})
    else:
        todo = [d for d in dates if d not in done]
    for i in range(0, len(todo), dates_per_job):
        value_dates(spark, data_dir, out_dir, todo[i:i + dates_per_job], n, seed)
    return read_daily_prices(spark, out_dir, first_date, last_date)


def read_daily_prices(spark: SparkSession, out_dir: str, first_date: dt.date | None = None,
                      last_date: dt.date | None = None) -> DataFrame:
    path = f"{out_dir}/prices"
    if not path_exists(spark, path):
        empty = "valuation_date date, request_id long, ticker string, option_type string, " \
                "row_no long, contract_symbol string, strike double, variation_no int, day int, " \
                "date date, price double"
        return spark.createDataFrame([], empty)
    df = spark.read.parquet(path).filter(F.col("request_id").isNotNull())
    if first_date is not None:
        df = df.filter(F.col("valuation_date") >= F.lit(first_date))
    if last_date is not None:
        df = df.filter(F.col("valuation_date") <= F.lit(last_date))
    return df.select(*DAILY_COLUMNS)
