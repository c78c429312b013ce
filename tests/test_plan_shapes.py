"""Shapes of the physical plans that matter at scale: pruned and filtered
scans, partial aggregation before shuffles, and no row-at-a-time Python."""

from __future__ import annotations

import re

from optionframe import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.request_parse(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan and "rate_pct" in scan


def test_latest_reductions_aggregate_partially(spark, sf_small):
    for df in (jobs.latest_open_quote(spark, sf_small), jobs.chain_latest_snapshot(spark, sf_small)):
        plan = _plan(df)
        assert "partial_" in plan
        assert "Window" not in plan


def test_no_row_at_a_time_python_anywhere(spark, sf_small):
    for job in (jobs.request_validate, jobs.matched_contracts, jobs.horizon_expand, jobs.result_load,
                jobs.market_data_coverage, jobs.black_scholes_value, jobs.call_value,
                jobs.independent_value):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan, job.__name__


def test_side_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.chain_side_filter(spark, sf_small, "put"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "option_type" in line][0]
    assert "EqualTo(option_type,put)" in scan


def test_contracts_are_spread_before_their_days(spark, sf_small):
    """The last shuffle before the kernel deals contracts; their days are expanded in the task."""
    for df in (jobs.call_value(spark, sf_small), jobs.independent_value(spark, sf_small),
               jobs.chain_scenario_valuation(spark, sf_small), jobs.convergence_run(spark, sf_small)):
        plan = _plan(df)
        kernel, days, deal = (plan.index(node) for node in ("MapInArrow", "Generate explode(sequence", "Exchange"))
        assert kernel < days < deal
        assert re.search(r"Exchange [^\n]*_part", plan) and "hashpartitioning(_part" not in plan


def test_matching_reads_the_chain_twice_at_most(spark, sf_small):
    scans = lambda df: sum("FileScan parquet" in line and "option_chain" in line for line in _plan(df).splitlines())
    assert scans(jobs.matched_contracts(spark, sf_small)) == 2
    assert scans(jobs.unmatched_requests(spark, sf_small)) == 1
