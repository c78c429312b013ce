"""Missing volatilities filled from neighbouring strikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optionframe.functions.parsing import is_finite
from optionframe.operators.market import CURRENT_CHAIN_SQL

#: Chain rows whose volatilities lie on one curve over the strikes.
CURVE = ["ticker", "snapshot_date", "expiry", "option_type"]


def volatility_fill(current: DataFrame) -> DataFrame:
    """The current chain with a volatility for every contract that has neighbours with one.

    A volatility that is null, not finite or negative is read off the straight line between the
    nearest strikes that have one (`source` 'between'), or taken from the nearest strike where all
    lie on one side ('edge').  Given ones stay ('feed'), and count with their mean where a strike
    has several.  Without any, or without a finite strike, it is null ('none').
    """
    strike, iv = F.col("strike"), F.col("iv")
    given = is_finite(iv) & (iv >= 0)
    by_strike = Window.partitionBy(*CURVE).orderBy("strike")
    here, first, last = Window.currentRow, Window.unboundedPreceding, Window.unboundedFollowing
    mean = F.avg(F.when(given & is_finite(strike), iv)).over(by_strike.rangeBetween(here, here))
    points = current.withColumn("mean", mean).withColumn("point", F.when(F.col("mean").isNotNull(), F.struct("strike", F.col("mean").alias("iv"))))
    near = (points.withColumn("low", F.last("point", ignorenulls=True).over(by_strike.rangeBetween(first, here)))
            .withColumn("high", F.first("point", ignorenulls=True).over(by_strike.rangeBetween(here, last))))
    low, high = F.col("low"), F.col("high")
    step = (strike - low["strike"]) / F.nullif(high["strike"] - low["strike"], F.lit(0.0))
    between = F.coalesce(low["iv"] + (high["iv"] - low["iv"]) * step, low["iv"])
    source = (F.when(given, "feed").when(~is_finite(strike) | (low.isNull() & high.isNull()), "none")
              .when(low.isNull() | high.isNull(), "edge").otherwise("between"))
    filled = (F.when(F.col("source") == "feed", iv).when(F.col("source") == "between", between)
              .when(F.col("source") == "edge", F.coalesce(low["iv"], high["iv"])))
    return near.withColumn("source", source).select(*CURVE, "row_no", "contract_symbol", "strike", filled.alias("iv"), "source")


# Reference SQL (DuckDB): the nearest strikes looked up row by row.
VOLATILITY_FILL_SQL = f"""
WITH c AS ({CURRENT_CHAIN_SQL}),
p AS (SELECT ticker, snapshot_date, expiry, option_type, strike, avg(iv) AS iv FROM c
      WHERE isfinite(iv) AND iv >= 0 AND isfinite(strike) GROUP BY ALL),
n AS (SELECT c.ticker, c.snapshot_date, c.expiry, c.option_type, c.row_no,
        max(p.strike) FILTER (p.strike <= c.strike) AS low, min(p.strike) FILTER (p.strike >= c.strike) AS high
      FROM c JOIN p USING (ticker, snapshot_date, expiry, option_type)
      WHERE isfinite(c.strike) AND NOT coalesce(isfinite(c.iv) AND c.iv >= 0, false) GROUP BY ALL)
SELECT c.ticker, c.snapshot_date, c.expiry, c.option_type, c.row_no, c.contract_symbol, c.strike,
  CASE WHEN isfinite(c.iv) AND c.iv >= 0 THEN c.iv
       WHEN l.iv IS NULL OR h.iv IS NULL OR low = high THEN coalesce(l.iv, h.iv)
       ELSE l.iv + (h.iv - l.iv) * (c.strike - low) / (high - low) END AS iv,
  CASE WHEN isfinite(c.iv) AND c.iv >= 0 THEN 'feed' WHEN l.iv IS NULL AND h.iv IS NULL THEN 'none'
       WHEN l.iv IS NULL OR h.iv IS NULL THEN 'edge' ELSE 'between' END AS source
FROM c LEFT JOIN n USING (ticker, snapshot_date, expiry, option_type, row_no)
LEFT JOIN p l ON l.ticker = c.ticker AND l.snapshot_date = c.snapshot_date AND l.expiry = c.expiry AND l.option_type = c.option_type AND l.strike = low
LEFT JOIN p h ON h.ticker = c.ticker AND h.snapshot_date = c.snapshot_date AND h.expiry = c.expiry AND h.option_type = c.option_type AND h.strike = high
"""
