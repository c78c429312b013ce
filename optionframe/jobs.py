"""Jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input
tables (``pricing_requests``, ``open_quotes``, ``option_chain``,
``shock_steps``, ``contract_specs``, ``result_lines``, one Parquet dataset
each) and returns the job's result as a DataFrame.  Parameters have the
documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optionframe.config import fresh_dir
from optionframe.operators import chain_changes as changes
from optionframe.operators import volatility_fill as smile
from optionframe.operators import horizon, intake, market, matching, results, scenarios, valuation
from optionframe.plans import chain, curves, daily, history, late_data, market_checks, runs
from optionframe.plans import scenarios as plan_scenarios
from optionframe.sinks import files
from optionframe.sources.tables import read_table


# ---------------------------------------------------------------- inputs

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.parse_requests(read_table(spark, data_dir, "pricing_requests"))


def _validated(spark, data_dir):
    return intake.validate_requests(_parsed(spark, data_dir))


def _quotes(spark, data_dir):
    return read_table(spark, data_dir, "open_quotes")


def _chain(spark, data_dir):
    return read_table(spark, data_dir, "option_chain")


def _current(spark, data_dir):
    return market.chain_latest_snapshot(_chain(spark, data_dir))


def _spots(spark, data_dir):
    valid = intake.valid_requests(_validated(spark, data_dir))
    return matching.spot_join(valid, market.latest_open_quote(_quotes(spark, data_dir)))


def _matched(spark, data_dir):
    """Matched expiries of the valid requests, without chain rows."""
    valid = intake.valid_requests(_validated(spark, data_dir))
    return matching.match_expiries(valid, _chain(spark, data_dir))


def _matches(spark, data_dir, keep=()):
    return matching.expiry_asof_join(_matched(spark, data_dir), _chain(spark, data_dir), keep)


def _contracts(spark, data_dir):
    return matching.matched_contracts(_matches(spark, data_dir), _spots(spark, data_dir))


def _quoted_contracts(spark, data_dir):
    """Contracts to value with the bid and ask of the same chain row."""
    return matching.matched_contracts(_matches(spark, data_dir, ("bid", "ask")), _spots(spark, data_dir), ("bid", "ask"))


def _grid(spark, data_dir, include_expiry=True):
    return horizon.horizon_expand(_contracts(spark, data_dir), include_expiry)


def _spread_grid(spark, data_dir, include_expiry=True, in_runs=True):
    """The grid for pricing: contracts are dealt to the tasks, which then expand their days."""
    return horizon.horizon_expand(valuation.spread(_contracts(spark, data_dir), horizon.CONTRACT_KEY), include_expiry, in_runs=in_runs)


# ---------------------------------------------------------------- intake

def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pricing requests, one per request id."""
    return _parsed(spark, data_dir)


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests with their validation status, valid and rejected ones
    written apart."""
    return runs.run_request_validate(spark, data_dir, fresh_dir(spark, "request_validate"))


def spec_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and checked hand-entered contracts."""
    return intake.spec_intake(read_table(spark, data_dir, "contract_specs"))


# ---------------------------------------------------------------- market data

def latest_open_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current opening quote per ticker and day."""
    return market.latest_open_quote(_quotes(spark, data_dir))


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days whose current quote is unusable, with the reason."""
    return market.quote_quarantine(_quotes(spark, data_dir))


def chain_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current option chain."""
    return _current(spark, data_dir)


def chain_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpriceable rows of the current chain, with the first reason, written
    apart from the priceable rows."""
    return runs.run_chain_quarantine(spark, data_dir, fresh_dir(spark, "chain_quarantine"))


def chain_side_filter(spark: SparkSession, data_dir: str, option_type: str = "call") -> DataFrame:
    """The calls (or puts) of the current chain."""
    return market.chain_side_filter(_current(spark, data_dir), option_type)


def chain_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing columns of the current chain, volatility at four decimals."""
    return market.chain_project(_current(spark, data_dir))


def chain_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract counts of the current chain per ticker, day, side and expiry."""
    return market.chain_count(_current(spark, data_dir))


def chain_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts added, dropped or changed between successive chain downloads."""
    return changes.chain_changes(_chain(spark, data_dir))


def volatility_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current chain with missing volatilities filled from neighbouring strikes."""
    return smile.volatility_fill(_current(spark, data_dir))


def market_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which market data exists per ticker and day, and how many requests need it."""
    return market.market_data_coverage(_quotes(spark, data_dir), _chain(spark, data_dir),
                                       _current(spark, data_dir), _parsed(spark, data_dir))


# ---------------------------------------------------------------- matching

def spot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with their spot price."""
    return _spots(spark, data_dir)


def expiry_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain rows matched to each valid request and side."""
    return _matches(spark, data_dir)


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests without quote or chain."""
    valid = intake.valid_requests(_validated(spark, data_dir))
    return matching.unmatched_requests(valid, _spots(spark, data_dir), _matched(spark, data_dir))


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final outcome of every request, written apart by status."""
    return runs.run_request_intake(spark, data_dir, fresh_dir(spark, "request_intake"))


def matched_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts to value, with spot, rate and rounded volatility."""
    return _contracts(spark, data_dir)


def horizon_expand(spark: SparkSession, data_dir: str, include_expiry: bool = True) -> DataFrame:
    """Matched contracts expanded over their days."""
    return _grid(spark, data_dir, include_expiry)


def result_order(spark: SparkSession, data_dir: str, include_expiry: bool = True) -> DataFrame:
    """File order of grid rows within each request and side."""
    return horizon.result_order(_grid(spark, data_dir, include_expiry))


# ---------------------------------------------------------------- valuation

def call_value(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Calls of the grid priced with shared draws."""
    return valuation.call_value(_spread_grid(spark, data_dir), n, seed, is_spread=True)


def put_value(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Puts of the grid priced with shared draws."""
    return valuation.put_value(_spread_grid(spark, data_dir), n, seed, is_spread=True)


def independent_value(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0,
                      include_expiry: bool = True) -> DataFrame:
    """Grid priced with independent draws per row."""
    return valuation.independent_value(_spread_grid(spark, data_dir, include_expiry), n, seed, is_spread=True)


def black_scholes_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form price of every grid row."""
    return valuation.black_scholes_value(_grid(spark, data_dir))


def valuation_with_error(spark: SparkSession, data_dir: str, n: int = 10_000,
                         seed: int = 0) -> DataFrame:
    """Shared-draw prices with standard error and confidence interval."""
    return valuation.valuation_with_error(_spread_grid(spark, data_dir), n, seed, is_spread=True)


def chain_valuation(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Prices of every matched contract for each day before the requested expiry.

    Runs the whole job into a new folder under the checkpoint root: request
    outcomes by status, current chain snapshots, the price table and the
    result CSVs (see ``plans.runs``); returns the stored prices.
    """
    return runs.run_chain_valuation(spark, data_dir, fresh_dir(spark, "chain_valuation"), n, seed)


def chain_valuation_as_of(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Prices on arrival: each request with the market data published by then."""
    return chain.chain_valuation_as_of(read_table(spark, data_dir, "pricing_requests"), _quotes(spark, data_dir),
                                       _chain(spark, data_dir), n, seed)


def market_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model price of every matched contract against its market bid and ask."""
    return market_checks.market_price_check(_quoted_contracts(spark, data_dir))


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility that each matched contract's market price implies."""
    return market_checks.implied_volatilities(_quoted_contracts(spark, data_dir))


def valuation_backtest(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Mean prices against mean payoffs at maturity, by ticker, side and day."""
    return market_checks.valuation_backtest(_contracts(spark, data_dir),
                                            market.latest_open_quote(_quotes(spark, data_dir)), n, seed)


def request_summary(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Outcome, contract count, priced rows, NULL prices and top price per request."""
    return runs.run_request_summary(spark, data_dir, fresh_dir(spark, "request_summary"), n, seed)


# ---------------------------------------------------------------- specs and scenarios

def _specs(spark, data_dir):
    return intake.spec_intake(read_table(spark, data_dir, "contract_specs"))


def _ladder(spark, data_dir):
    return scenarios.scenario_ladder(read_table(spark, data_dir, "shock_steps"))


def scenario_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios of every shock set."""
    return _ladder(spark, data_dir)


def scenario_apply(spark: SparkSession, data_dir: str, shock_set: str = "base") -> DataFrame:
    """Valued specs shifted by each scenario of one shock set."""
    specs = intake.valuable_specs(_specs(spark, data_dir))
    return scenarios.scenario_apply(specs, _ladder(spark, data_dir), shock_set)


def scenario_grid(spark: SparkSession, data_dir: str, shock_set: str = "base") -> DataFrame:
    """Shifted specs over their days."""
    return scenarios.scenario_grid(scenario_apply(spark, data_dir, shock_set))


def call_put_curve(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Each valued spec as call and put for every day through expiry, with price logs."""
    curve = runs.run_call_put_curve(spark, data_dir, fresh_dir(spark, "call_put_curve"), n, seed)
    return curve.select(*curves.CURVE_COLUMNS)


def parity_check(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Put-call parity of the curves, flagged beyond simulation error."""
    return curves.parity_check(curves.call_put_curve(_specs(spark, data_dir), n, seed), n)


def scenario_valuation(spark: SparkSession, data_dir: str, shock_set: str = "base",
                       n_call: int = 1_000_000, n_put: int = 10_000_000,
                       seed: int = 0) -> DataFrame:
    """Each valued spec under each scenario of a shock set, shared draws per side,
    with one report per spec."""
    return runs.run_scenario_valuation(spark, data_dir, fresh_dir(spark, "scenario_valuation"),
                                       shock_set, n_call, n_put, seed)


def scenario_price_change(spark: SparkSession, data_dir: str, shock_set: str = "base",
                          n_call: int = 1_000_000, n_put: int = 10_000_000,
                          seed: int = 0) -> DataFrame:
    """Price change of each shifted scenario against scenario 0."""
    grid = scenario_grid(spark, data_dir, shock_set)
    valued = plan_scenarios.scenario_valuation(grid, n_call, n_put, seed)
    return plan_scenarios.scenario_price_change(valued)


def chain_scenario_valuation(spark: SparkSession, data_dir: str, shock_set: str = "base",
                             n: int = 10_000, seed: int = 0) -> DataFrame:
    """Matched contracts under each scenario of a shock set."""
    return plan_scenarios.chain_scenario_valuation(_contracts(spark, data_dir),
                                                   _ladder(spark, data_dir), shock_set, n, seed)


# ---------------------------------------------------------------- files of earlier runs

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "result_lines")


def result_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-file lines split on commas."""
    return results.result_scan(_lines(spark, data_dir))


def result_header_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-file lines without header lines."""
    return results.result_header_filter(results.result_scan(_lines(spark, data_dir)))


def result_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed result-file data lines; fails on a line with under four fields."""
    lines = _lines(spark, data_dir)
    return results.result_project(results.result_header_filter(results.result_scan(lines)))


def result_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed result rows, registered as the views callOption and PutOption."""
    loaded = results.result_load(_lines(spark, data_dir))
    results.register_result_views(loaded)
    return loaded


def result_load_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows as four text columns, registered as callOption and PutOption."""
    loaded = results.result_load_legacy(_lines(spark, data_dir))
    results.register_result_views(loaded, results.LEGACY_COLUMNS)
    return loaded


def result_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """What SQL sees through callOption and PutOption after loading."""
    result_load(spark, data_dir)
    return results.result_views(spark)


def result_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded results summarised per ticker, side and variation."""
    return results.result_stats(results.result_load(_lines(spark, data_dir)))


def result_latest_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest result file of each ticker and side."""
    lines = _lines(spark, data_dir)
    return results.result_latest_per_ticker(lines, results.result_load(lines))


def result_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and line counts of every file left by earlier runs."""
    return results.result_file_audit(_lines(spark, data_dir))


def result_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result data lines that cannot be fully typed, with the reason, written
    apart from the typed lines."""
    return runs.run_result_line_quarantine(spark, data_dir, fresh_dir(spark, "result_lines"))


def scenario_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of earlier scenario reports."""
    return results.scenario_report_scan(_lines(spark, data_dir))


def price_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated prices of earlier price logs, numbered by run."""
    return results.price_log_scan(_lines(spark, data_dir))


# ---------------------------------------------------------------- file outputs

def chain_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest current chain per ticker and side; return the files as text rows."""
    path = fresh_dir(spark, "chain_snapshots")
    files.write_chain_snapshot(_chain(spark, data_dir), path)
    return files.read_chain_snapshot(spark, path)


def result_csv_sink(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Write result CSVs of the chain valuation; return the files read back."""
    out = fresh_dir(spark, "result_csv")
    runs.run_chain_valuation(spark, data_dir, out, n, seed)
    return files.read_results(spark, f"{out}/results")


def scenario_report_sink(spark: SparkSession, data_dir: str, shock_set: str = "base",
                         n_call: int = 1_000_000, n_put: int = 10_000_000,
                         seed: int = 0) -> DataFrame:
    """Write a scenario report per spec; return the files read back."""
    out = fresh_dir(spark, "scenario_reports")
    runs.run_scenario_valuation(spark, data_dir, out, shock_set, n_call, n_put, seed)
    return files.read_scenario_reports(spark, f"{out}/reports")


def price_log_sink(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Append one run of curve prices to the price logs; return the logs read back."""
    out = fresh_dir(spark, "price_logs")
    runs.run_call_put_curve(spark, data_dir, out, n, seed)
    return files.read_price_logs(spark, f"{out}/logs")


def convergence_run(spark: SparkSession, data_dir: str, target: float = 0.005,
                    seed: int = 0) -> DataFrame:
    """Draw counts doubled from 1,000 per grid row until the standard error meets the target."""
    return valuation.convergence_run(_spread_grid(spark, data_dir, in_runs=False), target, seed, is_spread=True)


# ---------------------------------------------------------------- standing tables and daily runs

def price_history_upsert(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Chain valuation prices merged into a standing table, latest request winning."""
    table = fresh_dir(spark, "price_history")
    prices = chain.chain_valuation(_contracts(spark, data_dir), n, seed)
    history.upsert_price_history(prices, _parsed(spark, data_dir), table)
    return history.read_price_history(spark, table)


def daily_chain_valuation(spark: SparkSession, data_dir: str, first_date=None, last_date=None,
                          n: int = 100, seed: int = 0) -> DataFrame:
    """Chain valuation run date by date into date partitions."""
    return daily.run_daily_chain_valuation(spark, data_dir, fresh_dir(spark, "daily_chain_valuation"),
                                           first_date, last_date, n, seed)


def late_data_revaluation(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Requests re-valued after a later quote correction or chain re-download."""
    return late_data.late_data_revaluation(read_table(spark, data_dir, "pricing_requests"),
                                           _quotes(spark, data_dir), _chain(spark, data_dir), n, seed)
