"""Scenario valuation of hand-entered contracts and of matched chain contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optionframe.operators.horizon import CONTRACT_KEY, expand_days
from optionframe.operators.scenarios import attach_scenarios, shift
from optionframe.operators.valuation import simulate, spread

SCENARIO_KEY = ["spec_id", "variation_no", "day"]
SCENARIO_COLUMNS = ["spec_id", "variation_no", "day", "variation", "option_type", "date", "price"]


def scenario_valuation(grid: DataFrame, n_call: int = 1_000_000, n_put: int = 10_000_000,
                       seed: int = 0) -> DataFrame:
    """Scenario grid rows priced on their spec's own side.

    Calls share one stream of ``n_call`` draws and puts one of ``n_put``;
    because the draws are shared, scenario 0 equals the unshifted contract
    priced with the same draws, and price changes between scenarios carry no
    sampling noise from different draws.
    """
    calls = simulate(grid.filter(F.col("option_type") == "call"), SCENARIO_KEY, n_call, seed)
    puts = simulate(grid.filter(F.col("option_type") == "put"), SCENARIO_KEY, n_put, seed)
    return calls.select(*SCENARIO_COLUMNS).unionByName(puts.select(*SCENARIO_COLUMNS))


def scenario_price_change(valued: DataFrame) -> DataFrame:
    """Change of each shifted scenario's price against scenario 0 on the same day."""
    day = Window.partitionBy("spec_id", "day")
    base = F.max(F.when(F.col("variation_no") == 0, F.struct("price"))).over(day)
    change = F.col("price") - F.col("base_price")
    pct = F.when((F.col("base_price") != 0), change / F.col("base_price"))
    return (valued.withColumn("_base", base).filter((F.col("variation_no") > 0) & F.col("_base").isNotNull())
            .withColumn("base_price", F.col("_base.price"))
            .select("spec_id", "variation_no", "day", "variation", "base_price", "price",
                    change.alias("change"), pct.alias("pct_change")))


CHAIN_SCENARIO_KEY = ["request_id", "option_type", "row_no", "variation_no", "day"]
CHAIN_SCENARIO_COLUMNS = ["request_id", "option_type", "row_no", "variation_no", "day", "variation",
                          "t", "date", "strike", "iv", "spot", "rate", "price"]


def chain_scenario_valuation(contracts: DataFrame, ladder: DataFrame, shock_set: str = "base",
                             n: int = 10_000, seed: int = 0) -> DataFrame:
    """Matched contracts shifted by each scenario, over days 1..D, priced with shared draws.

    D is the requested expiry minus the valuation date, expiry day included.
    Scenario 0 rows equal the shared-draw call and put values for the same
    seed and n.  Shifted contracts are dealt to the tasks, which then expand their days.
    """
    shifted = spread(shift(attach_scenarios(contracts, ladder, shock_set)), [*CONTRACT_KEY, "variation_no"])
    d = F.datediff(F.col("requested_expiry"), F.col("valuation_date"))
    grid = expand_days(shifted, d, F.col("valuation_date"), in_runs=True)
    return simulate(grid, CHAIN_SCENARIO_KEY, n, seed, is_spread=True).select(*CHAIN_SCENARIO_COLUMNS)
