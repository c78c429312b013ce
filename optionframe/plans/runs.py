"""Complete runs that write every output of a job to one folder.

A run reads its inputs with declared schemas, writes its main table as
Parquet, reads it back (which cuts the lineage, so later outputs neither
recompute the simulation nor depend on lost executors), and writes its
side outputs from the stored table.  Re-running into the same folder gives
the same files.

Layout under ``out_dir``:

* ``requests/status=<status>/`` -- every request with its outcome; the
  ``ok`` partition is the table of valid requests, the others hold the
  rejected and unmatched ones;
* ``chain/`` and ``chain_quarantine/`` -- priceable rows of the current chain,
  and the rows that cannot be priced with their reason;
* ``result_lines/`` and ``result_line_quarantine/`` -- result-file data lines
  that type fully, and the others with their reason;
* ``chain_snapshots/ticker=<T>/option_type=<side>/`` -- the current chain;
* ``prices/`` -- chain valuation prices;
* ``results/<TICKER>_MC_<Side>_Result.csv`` -- result CSVs;
* ``curves/`` and ``logs/log=<Side> Result.txt/`` -- call and put curves and
  their price logs;
* ``scenarios/`` and ``reports/spec_id=<id>/`` -- scenario prices and reports.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from optionframe.operators import intake as intake_ops
from optionframe.operators import market, matching, results, scenarios
from optionframe.plans import chain, curves
from optionframe.plans import scenarios as scenario_plans
from optionframe.sinks import files
from optionframe.sources.tables import read_table


def _store(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _market(spark: SparkSession, data_dir: str):
    """Chain, spots, matched expiries and request outcomes of one run.

    Spots and expiries feed several outputs, so they are persisted for the run
    (memory, spilling to disk); a lost block is recomputed from its lineage.
    ``_release`` frees them.  The chain is read anew for each output, which needs
    only some of its columns or rows.
    """
    parsed = intake_ops.parse_requests(read_table(spark, data_dir, "pricing_requests"))
    validated = intake_ops.validate_requests(parsed)
    valid = intake_ops.valid_requests(validated)
    listed = read_table(spark, data_dir, "option_chain")
    spots = matching.spot_join(
        valid, market.latest_open_quote(read_table(spark, data_dir, "open_quotes"))).persist(
        StorageLevel.MEMORY_AND_DISK)
    matched = matching.match_expiries(valid, listed).persist(StorageLevel.MEMORY_AND_DISK)
    unmatched = matching.unmatched_requests(valid, spots, matched)
    outcome = matching.request_intake(parsed, validated, unmatched, matched)
    return listed, spots, matched, outcome


def _release(*frames: DataFrame) -> None:
    for frame in frames:
        frame.unpersist()


def run_request_intake(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every request's outcome, partitioned by status, and return it.

    Only the keys of the chain are read, for the expiries that it lists.
    """
    parsed = intake_ops.parse_requests(read_table(spark, data_dir, "pricing_requests"))
    validated = intake_ops.validate_requests(parsed)
    valid = intake_ops.valid_requests(validated)
    spots = matching.spot_join(valid, market.latest_open_quote(read_table(spark, data_dir, "open_quotes")))
    matched = matching.match_expiries(valid, read_table(spark, data_dir, "option_chain")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unmatched = matching.unmatched_requests(valid, spots, matched)
        return _store(matching.request_intake(parsed, validated, unmatched, matched), f"{out_dir}/requests", ["status"])
    finally:
        _release(matched)


def run_request_summary(spark: SparkSession, data_dir: str, out_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """One line per request: outcome, contracts, priced rows and the top price.

    Outcomes and contracts are stored first, so nothing is matched twice.
    """
    listed, spots, matched, outcome = _market(spark, data_dir)
    try:
        stored_outcome = _store(outcome, f"{out_dir}/requests", ["status"])
        contracts = _store(matching.matched_contracts(matching.expiry_asof_join(matched, listed), spots), f"{out_dir}/contracts")
    finally:
        _release(spots, matched)
    return chain.request_summary(stored_outcome, contracts, chain.chain_valuation(contracts, n, seed))


def run_chain_valuation(spark: SparkSession, data_dir: str, out_dir: str, n: int = 100,
                        seed: int = 0) -> DataFrame:
    """The main job: outcomes, chain snapshots, prices and result CSVs."""
    listed, spots, matched, outcome = _market(spark, data_dir)
    try:
        stored_outcome = _store(outcome, f"{out_dir}/requests", ["status"])
        files.write_chain_snapshot(listed, f"{out_dir}/chain_snapshots")
        market.chain_quarantine(market.chain_latest_snapshot(listed)).write.mode("overwrite").parquet(f"{out_dir}/chain_quarantine")
        contracts = matching.matched_contracts(matching.expiry_asof_join(matched, listed), spots)
        prices = _store(chain.chain_valuation(contracts, n, seed), f"{out_dir}/prices")
    finally:
        _release(spots, matched)
    files.write_results(prices, f"{out_dir}/results", stored_outcome)
    return prices


def run_call_put_curve(spark: SparkSession, data_dir: str, out_dir: str, n: int = 10_000,
                       seed: int = 0) -> DataFrame:
    """Call and put curves of the hand-entered contracts, with their price logs."""
    specs = intake_ops.spec_intake(read_table(spark, data_dir, "contract_specs"))
    curve = _store(curves.call_put_curve(specs, n, seed), f"{out_dir}/curves")
    files.append_price_log(curve, f"{out_dir}/logs")
    return curve


def run_scenario_valuation(spark: SparkSession, data_dir: str, out_dir: str,
                           shock_set: str = "base", n_call: int = 1_000_000,
                           n_put: int = 10_000_000, seed: int = 0) -> DataFrame:
    """Scenario prices of the hand-entered contracts, with one report per spec."""
    specs = intake_ops.valuable_specs(
        intake_ops.spec_intake(read_table(spark, data_dir, "contract_specs")))
    ladder = scenarios.scenario_ladder(read_table(spark, data_dir, "shock_steps"))
    grid = scenarios.scenario_grid(scenarios.scenario_apply(specs, ladder, shock_set))
    valued = _store(scenario_plans.scenario_valuation(grid, n_call, n_put, seed),
                    f"{out_dir}/scenarios")
    files.write_scenario_reports(valued, f"{out_dir}/reports")
    return valued


def run_request_validate(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate requests; write valid and rejected ones apart, by status."""
    validated = intake_ops.validate_requests(
        intake_ops.parse_requests(read_table(spark, data_dir, "pricing_requests")))
    return _store(validated, f"{out_dir}/requests", ["status"])


def run_chain_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the priceable current chain and its quarantined rows apart;
    return the quarantine."""
    current = market.chain_latest_snapshot(read_table(spark, data_dir, "option_chain")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        bad = _store(market.chain_quarantine(current), f"{out_dir}/chain_quarantine")
        current.filter(market.chain_reason().isNull()).write.mode("overwrite").parquet(f"{out_dir}/chain")
    finally:
        _release(current)
    return bad


def run_result_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write fully typed result lines and the quarantined ones apart; return
    the quarantine."""
    lines = read_table(spark, data_dir, "result_lines")
    bad = _store(results.result_line_quarantine(lines), f"{out_dir}/result_line_quarantine")
    typed = (results.result_header_filter(results.result_scan(lines))
             .join(bad.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))
    results.result_project(typed).write.mode("overwrite").parquet(f"{out_dir}/result_lines")
    return bad
