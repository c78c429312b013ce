"""Jobs: daily runs, the price history, curves, scenarios and summaries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import rows
from optionframe import jobs
from optionframe.operators import intake, scenarios
from optionframe.plans import curves, daily
from optionframe.plans import scenarios as scenario_plans
from optionframe.sources.tables import read_table


def test_a_redone_date_without_requests_is_emptied(spark, scratch_dir):
    quotes = [("AAA", day, 100.0, f"{day}T09:00:00", "primary") for day in ("2024-01-02", "2024-01-03")]
    chain = [("AAA", day, f"{day}T10:00:00", "call", 0, "2024-01-12", 100.0, 0.3) for day in ("2024-01-02", "2024-01-03")]
    asked = [(i, f"2024-01-0{i + 1}T12:00:00", "AAA", "call", "2", "12-01-2024") for i in (1, 2)]
    left = []
    for name, given in (("both", asked), ("one", asked[:1])):
        data = f"{scratch_dir}/{name}"
        rows.requests(spark, given).write.parquet(f"{data}/pricing_requests.parquet")
        rows.quotes(spark, quotes).write.parquet(f"{data}/open_quotes.parquet")
        rows.chain(spark, chain).write.parquet(f"{data}/option_chain.parquet")
        priced = daily.run_daily_chain_valuation(spark, data, f"{scratch_dir}/out", redo=True)
        left.append({r.request_id for r in priced.select("request_id").collect()})
    assert left == [{1, 2}, {1}]


def _specs(spark):
    return intake.spec_intake(rows.specs(spark, [
        (1, "AAA", "call", 100.0, 100.0, 30.0, 2.0, "2024-01-02", "2024-01-12"),
        (2, "AAA", "put", 100.0, 110.0, 30.0, 2.0, "2024-01-02", "2024-01-12"),
        (3, "BBB", "put", None, 110.0, 30.0, 2.0, "2024-01-02", "2024-01-05"),
        (4, "BBB", "put", 50.0, 55.0, 30.0, 2.0, "2024-01-02", "2024-01-02"),
    ]))


def test_curves_and_parity(spark):
    n = 20_000
    curve = curves.call_put_curve(_specs(spark), n=n, seed=2)
    counts = {r.spec_id: r["count"] for r in curve.groupBy("spec_id").count().collect()}
    assert counts == {1: 20, 2: 20, 3: 6}
    parity = curves.parity_check(curve, n=n).collect()
    assert {r.spec_id for r in parity} == {1, 2}
    assert not any(r.flagged for r in parity)
    by_day = {}
    for r in parity:
        by_day.setdefault(r.day, set()).add(round(r.gap, 9))
    assert all(len(g) == 1 for g in by_day.values())


def test_scenarios_and_price_change(spark):
    ladder = scenarios.scenario_ladder(rows.shocks(spark, [
        ("s", 0, 1.0, 0.01, 2.0, 0.001), ("s", 1, -0.5, -0.02, -1.0, 0.0), ("s", 2, 9.0, 9.0, 9.0, 9.0)]))
    got = {r.variation_no: r for r in ladder.collect()}
    assert got[0].variation == "Original" and got[2].variation == "2"
    assert math.isclose(got[2].c_strike, 0.5) and math.isclose(got[2].c_iv, -0.01)
    applied = scenarios.scenario_apply(intake.valuable_specs(_specs(spark)), ladder, "s")
    assert applied.count() == 9
    assert scenarios.scenario_apply(intake.valuable_specs(_specs(spark)), ladder, "none").count() == 0
    grid = scenarios.scenario_grid(applied)
    valued = scenario_plans.scenario_valuation(grid, n_call=5000, n_put=7000, seed=1)
    assert valued.count() == 3 * 10 + 3 * 10 + 3 * 3
    base = scenario_plans.scenario_valuation(
        scenarios.scenario_grid(scenarios.scenario_apply(intake.valuable_specs(_specs(spark)),
                                                         ladder.filter("variation_no = 0"), "s")),
        n_call=5000, n_put=7000, seed=1)
    v0 = {(r.spec_id, r.day): r.price for r in valued.filter("variation_no = 0").collect()}
    assert v0 == {(r.spec_id, r.day): r.price for r in base.collect()}
    change = scenario_plans.scenario_price_change(valued).collect()
    for r in change:
        if r.price is not None and r.base_price is not None:
            assert r.change == r.price - r.base_price


def test_default_shock_ladder(spark):
    ladder = {r.variation_no: r for r in scenarios.scenario_ladder(scenarios.default_shocks(spark)).collect()}
    assert sorted(ladder) == [0, 1, 2]
    assert math.isclose(ladder[2].c_spot, 3.16 - 2.44) and math.isclose(ladder[1].c_iv, 0.0852)


def test_request_summary(spark, sf_small):
    """Counts and top prices, added up in plain Python from the contracts and prices."""
    got = {r.request_id: tuple(r)[1:] for r in jobs.request_summary(spark, sf_small, n=20, seed=2).collect()}
    status = {r.request_id: r.status for r in jobs.request_intake(spark, sf_small).collect()}
    contracts, prices = {}, {}
    for r in jobs.matched_contracts(spark, sf_small).collect():
        contracts[r.request_id] = contracts.get(r.request_id, 0) + 1
    for r in jobs.chain_valuation(spark, sf_small, n=20, seed=2).collect():
        prices.setdefault(r.request_id, []).append(r.price)
    expected = {}
    for request, outcome in status.items():
        own = prices.get(request, []) if outcome == "ok" else []
        known = [p for p in own if p is not None]
        expected[request] = (outcome, contracts.get(request, 0) if outcome == "ok" else 0, len(own), len(own) - len(known),
                             max(known, default=None))
    assert got == expected and any(v[4] for v in got.values())


def test_chain_scenario_zero_equals_call_and_put_values(spark, sf_small):
    from optionframe.operators import valuation
    from optionframe.plans.scenarios import chain_scenario_valuation
    contracts = jobs._contracts(spark, sf_small)
    ladder = scenarios.scenario_ladder(read_table(spark, sf_small, "shock_steps"))
    shifted = chain_scenario_valuation(contracts, ladder, "base", n=3000, seed=4)
    key = ["request_id", "option_type", "row_no", "day"]
    zero = {tuple(r[k] for k in key): r.price for r in shifted.filter("variation_no = 0").collect()}
    grid = jobs._grid(spark, sf_small)
    plain = {}
    for frame in (valuation.call_value(grid, n=3000, seed=4), valuation.put_value(grid, n=3000, seed=4)):
        plain.update({tuple(r[k] for k in key): r.price for r in frame.collect()})
    assert zero == plain and len(zero) > 0
    per_contract = shifted.groupBy("request_id", "option_type", "row_no").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("variation_no").alias("v"))
    assert per_contract.filter("n % v != 0").count() == 0
