"""What changed between successive downloads of an option chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTRACT = ["ticker", "expiry", "option_type", "contract_symbol"]
LISTED_VALUES = ["strike", "iv", "last_price", "bid", "ask", "volume", "open_interest"]


def chain_changes(chain: DataFrame) -> DataFrame:
    """Contracts added, dropped or changed by each download, so that a copy of the chains can follow.

    A download lists one ticker and expiry at one `fetched_at`, and is compared with the one before it.
    Of several rows of a contract the first counts.  Dropped contracts carry the values they had last,
    under the time of the download that lacks them.  Each contract is compared with its own
    earlier listing, so no pair of downloads is joined.
    """
    listed = chain.groupBy(*CONTRACT, "fetched_at").agg(F.min_by(F.struct(*LISTED_VALUES), "row_no").alias("values"))
    in_turn = Window.partitionBy("ticker", "expiry").orderBy("fetched_at")
    downloads = (chain.select("ticker", "expiry", "fetched_at").distinct()
                 .select("*", F.lag("fetched_at").over(in_turn).alias("previous"), F.lead("fetched_at").over(in_turn).alias("next")))
    own = Window.partitionBy(*CONTRACT).orderBy("fetched_at")
    seen = (listed.join(downloads, ["ticker", "expiry", "fetched_at"])
            .select("*", F.lag("fetched_at").over(own).alias("seen_before"), F.lag("values").over(own).alias("old"),
                    F.lead("fetched_at").over(own).alias("seen_next")))
    is_new = F.col("seen_before").isNull() | (F.col("seen_before") != F.col("previous"))
    arrival = F.when(is_new, "added").when(~F.col("values").eqNullSafe(F.col("old")), "changed")
    departure = F.when(F.col("next").isNotNull() & ~F.col("seen_next").eqNullSafe(F.col("next")), "dropped")
    return (seen.select(*CONTRACT, "values", F.explode(F.array(
                F.struct("fetched_at", arrival.alias("change")), F.struct(F.col("next").alias("fetched_at"), departure.alias("change")))).alias("event"))
            .where("event.change IS NOT NULL").select(*CONTRACT, "event.fetched_at", "event.change", "values.*"))


# Reference SQL (DuckDB): each download joined with the one before it.
CHAIN_CHANGES_SQL = """
WITH listed AS (
  SELECT DISTINCT ON (ticker, expiry, option_type, contract_symbol, fetched_at) *
  FROM option_chain ORDER BY ticker, expiry, option_type, contract_symbol, fetched_at, row_no),
downloads AS (
  SELECT *, lag(fetched_at) OVER (PARTITION BY ticker, expiry ORDER BY fetched_at) AS previous
  FROM (SELECT DISTINCT ticker, expiry, fetched_at FROM option_chain)),
earlier AS (
  SELECT l.* REPLACE (d.fetched_at AS fetched_at)
  FROM listed l JOIN downloads d ON l.ticker = d.ticker AND l.expiry = d.expiry AND l.fetched_at = d.previous)
SELECT ticker, expiry, option_type, contract_symbol, fetched_at,
  CASE WHEN e.row_no IS NULL THEN 'added' WHEN l.row_no IS NULL THEN 'dropped' ELSE 'changed' END AS change,
  CASE WHEN l.row_no IS NULL THEN e.strike ELSE l.strike END AS strike,
  CASE WHEN l.row_no IS NULL THEN e.iv ELSE l.iv END AS iv,
  CASE WHEN l.row_no IS NULL THEN e.last_price ELSE l.last_price END AS last_price,
  CASE WHEN l.row_no IS NULL THEN e.bid ELSE l.bid END AS bid,
  CASE WHEN l.row_no IS NULL THEN e.ask ELSE l.ask END AS ask,
  CASE WHEN l.row_no IS NULL THEN e.volume ELSE l.volume END AS volume,
  CASE WHEN l.row_no IS NULL THEN e.open_interest ELSE l.open_interest END AS open_interest
FROM listed l FULL JOIN earlier e USING (ticker, expiry, option_type, contract_symbol, fetched_at)
WHERE l.row_no IS NULL OR e.row_no IS NULL OR l.strike IS DISTINCT FROM e.strike OR l.iv IS DISTINCT FROM e.iv
  OR l.last_price IS DISTINCT FROM e.last_price OR l.bid IS DISTINCT FROM e.bid OR l.ask IS DISTINCT FROM e.ask
  OR l.volume IS DISTINCT FROM e.volume OR l.open_interest IS DISTINCT FROM e.open_interest
"""
