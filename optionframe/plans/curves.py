"""Call and put curves of hand-entered contracts, and their parity check."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionframe.operators.horizon import expand_days
from optionframe.operators.intake import valuable_specs
from optionframe.operators.valuation import simulate

CURVE_COLUMNS = ["spec_id", "option_type", "day", "t", "date", "spot", "strike", "price"]
CURVE_KEY = ["spec_id", "option_type", "day"]


def call_put_curve(specs: DataFrame, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Each valued spec priced as both a call and a put for days 1..days.

    Every row of both sides shares one set of n draws, so the curves are
    smooth in time and call minus put is exact parity up to the simulated
    forward.  The spec's own side is ignored.  ``iv`` and ``rate`` are kept
    for the parity check.
    """
    both = (valuable_specs(specs).drop("option_type")
            .withColumn("option_type", F.explode(F.array(F.lit("call"), F.lit("put")))))
    grid = expand_days(both, F.col("days"), F.col("start_date"))
    priced = simulate(grid, CURVE_KEY, n, seed, shared=True)
    return priced.select(*CURVE_COLUMNS, "iv", "rate")


def parity_check(curve: DataFrame, n: int = 10_000) -> DataFrame:
    """Put-call parity per spec and day, flagged beyond simulation error.

    gap = call - put - (spot - strike * exp(-rate * t)).  With shared draws
    it equals exp(-rate * t) * mean(S) - spot, so it does not depend on the
    strike; the bound is four standard errors of that mean.
    """
    sides = (curve.groupBy("spec_id", "day")
             .agg(F.first(F.when(F.col("option_type") == "call", F.col("price")), True).alias("call_price"),
                  F.first(F.when(F.col("option_type") == "put", F.col("price")), True).alias("put_price"),
                  F.first("spot").alias("spot"), F.first("strike").alias("strike"),
                  F.first("iv").alias("iv"), F.first("rate").alias("rate"), F.first("t").alias("t")))
    both = sides.filter(F.col("call_price").isNotNull() & F.col("put_price").isNotNull())
    gap = (F.col("call_price") - F.col("put_price")
           - (F.col("spot") - F.col("strike") * F.exp(-F.col("rate") * F.col("t"))))
    bound = (F.lit(4.0) * F.col("spot") * F.col("iv") * F.sqrt(F.col("t"))
             * F.exp(F.col("iv") * F.col("iv") * F.col("t") / 2.0) / F.lit(math.sqrt(n)) + F.lit(1e-4))
    return (both.withColumn("gap", gap)
            .select("spec_id", "day", "call_price", "put_price", "gap",
                    (F.abs(F.col("gap")) > bound).alias("flagged")))
