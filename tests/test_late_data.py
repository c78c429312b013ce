"""Re-valuation after late quote corrections and chain re-downloads."""

from __future__ import annotations

import math

import rows
from optionframe.plans.late_data import late_data_revaluation


def test_prices_on_arrival_and_after_late_data(spark):
    # Made-up market: AAA's open is corrected at noon; BBB's chain is
    # downloaded again in the afternoon with another strike; CCC has no late data.
    requests = rows.requests(spark, [
        (1, "2024-01-03T10:00:00", "AAA", "call", "0", "06-01-2024", "2024-01-03T10:00:05"),
        (2, "2024-01-03T10:00:00", "BBB", "call", "0", "06-01-2024", "2024-01-03T10:00:05"),
        (3, "2024-01-03T10:00:00", "CCC", "call", "0", "06-01-2024", "2024-01-03T10:00:05"),
    ])
    quotes = rows.quotes(spark, [
        ("AAA", "2024-01-03", 100.0, "2024-01-03T09:30:00", "primary"),
        ("AAA", "2024-01-03", 104.0, "2024-01-03T12:00:00", "consolidated"),
        ("BBB", "2024-01-03", 50.0, "2024-01-03T09:30:00", "primary"),
        ("CCC", "2024-01-03", 20.0, "2024-01-03T09:30:00", "primary"),
    ])
    chain = rows.chain(spark, [
        ("AAA", "2024-01-03", "2024-01-03T09:00:00", "call", 0, "2024-01-12", 95.0, 0.0),
        ("BBB", "2024-01-03", "2024-01-03T09:00:00", "call", 0, "2024-01-12", 45.0, 0.0),
        ("BBB", "2024-01-03", "2024-01-03T15:00:00", "call", 0, "2024-01-12", 40.0, 0.0),
        ("CCC", "2024-01-03", "2024-01-03T09:00:00", "call", 0, "2024-01-12", 15.0, 0.0),
    ])
    got = late_data_revaluation(requests, quotes, chain, n=50, seed=1).collect()
    assert {r.request_id for r in got} == {1, 2}
    aaa = sorted((r for r in got if r.request_id == 1), key=lambda r: r.day)
    assert [r.day for r in aaa] == [1, 2] and {r.reason for r in aaa} == {"quote_correction"}
    for r in aaa:
        assert math.isclose(r.price_before, 100.0 - 95.0, rel_tol=1e-12)
        assert math.isclose(r.price_after, 104.0 - 95.0, rel_tol=1e-12)
        assert math.isclose(r.change, 4.0, rel_tol=1e-9)
    bbb = {(r.contract_symbol, r.day): r for r in got if r.request_id == 2}
    assert {r.reason for r in bbb.values()} == {"chain_redownload"}
    before = {k: r.price_before for k, r in bbb.items() if r.price_before is not None}
    after = {k: r.price_after for k, r in bbb.items() if r.price_after is not None}
    assert {k[0][-8:] for k in before} == {"00045000"} and {k[0][-8:] for k in after} == {"00040000"}
    assert all(math.isclose(v, 5.0, rel_tol=1e-12) for v in before.values())
    assert all(math.isclose(v, 10.0, rel_tol=1e-12) for v in after.values())
