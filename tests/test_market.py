"""Current quotes, current chains and their quarantines."""

from __future__ import annotations

import datetime as dt
import math

import rows
from optionframe.operators import market


def test_latest_quote_with_corrections(spark):
    q = rows.quotes(spark, [
        ("AAA", "2024-01-03", 10.0, "2024-01-03T09:30:00", "primary"),
        ("AAA", "2024-01-03", 10.5, "2024-01-03T11:00:00", "consolidated"),
        ("AAA", "2024-01-03", 10.5, "2024-01-03T11:00:00", "consolidated"),
        ("BBB", "2024-01-03", 5.0, "2024-01-03T09:30:00", "primary"),
        ("BBB", "2024-01-03", 0.0, "2024-01-03T12:00:00", "primary"),
        ("CCC", "2024-01-03", float("nan"), "2024-01-03T09:30:00", "primary"),
        ("DDD", "2024-01-03", None, "2024-01-03T09:30:00", "primary"),
        ("EEE", "2024-01-03", float("inf"), "2024-01-03T09:30:00", "primary"),
    ])
    got = {r.ticker: r for r in market.latest_open_quote(q).collect()}
    assert (got["AAA"].open, got["AAA"].source, got["AAA"].revisions, got["AAA"].usable) == (
        10.5, "consolidated", 2, True)
    assert (got["BBB"].open, got["BBB"].usable) == (0.0, False)
    assert not got["CCC"].usable and not got["DDD"].usable and not got["EEE"].usable
    bad = {r.ticker: r for r in market.quote_quarantine(q).collect()}
    assert set(bad) == {"BBB", "CCC", "DDD", "EEE"}
    assert (bad["BBB"].reason, bad["BBB"].earlier_usable) == ("not_positive", True)
    assert (bad["CCC"].reason, bad["CCC"].earlier_usable) == ("missing", False)
    assert bad["DDD"].reason == "missing" and bad["EEE"].reason == "not_positive"


def _chain(spark):
    return rows.chain(spark, [
        # first download lists three strikes for the 01-12 expiry
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 0, "2024-01-12", 9.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 1, "2024-01-12", 10.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 2, "2024-01-12", 11.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 3, "2024-01-19", 10.0, 0.3),
        # a later download of 01-12 lists fewer strikes and replaces it
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "call", 0, "2024-01-12", 9.5, 0.31),
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "call", 1, "2024-01-12", 10.5, float("nan")),
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "call", 1, "2024-01-12", 10.5, float("nan")),
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "put", 0, "2024-01-12", 10.5, -0.2),
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "put", 1, "2024-01-12", 10.5, 0.25),
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "put", 2, "2024-01-12", 0.0, 0.25),
        ("AAA", "2024-01-03", "2024-01-03T15:00:00", "Put", 3, "2024-01-12", 11.0, 0.0),
    ])


def test_current_chain_keeps_latest_download_per_expiry(spark):
    current = market.chain_latest_snapshot(_chain(spark)).collect()
    keys = sorted((r.expiry.isoformat(), r.option_type, r.row_no, r.strike) for r in current)
    assert keys == [("2024-01-12", "Put", 3, 11.0), ("2024-01-12", "call", 0, 9.5),
                    ("2024-01-12", "call", 1, 10.5), ("2024-01-12", "put", 0, 10.5),
                    ("2024-01-12", "put", 1, 10.5), ("2024-01-12", "put", 2, 0.0),
                    ("2024-01-19", "call", 3, 10.0)]


def test_chain_quarantine_and_counts(spark):
    current = market.chain_latest_snapshot(_chain(spark))
    bad = {(r.option_type, r.row_no): r.reason for r in market.chain_quarantine(current).collect()}
    assert bad == {("call", 1): "iv_missing", ("put", 0): "iv_negative",
                   ("put", 2): "strike_not_positive", ("Put", 3): "unknown_type"}
    counts = {(r.option_type, r.expiry): (r.contracts, r.strikes, r.bad_iv)
              for r in market.chain_count(current).collect()}
    assert counts[("put", dt.date(2024, 1, 12))] == (3, 2, 1)
    assert counts[("call", dt.date(2024, 1, 12))] == (2, 2, 1)


def test_chain_project_rounds_volatility(spark):
    c = rows.chain(spark, [
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 0, "2024-01-12", 9.0, 0.367249),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 1, "2024-01-12", 9.0, 0.12345),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 2, "2024-01-12", 9.0, float("inf")),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 3, "2024-01-12", 9.0, 25.123456),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 4, "2024-01-12", 9.0, -0.00005),
    ])
    got = {r.row_no: r.iv for r in market.chain_project(market.chain_latest_snapshot(c)).collect()}
    assert got[0] == 0.3672 and got[1] == 0.1235 and got[2] is None and got[3] == 25.1235
    assert math.isclose(got[4], -0.0001)


def test_side_filter_pushes_down_to_the_scan(spark, sf_small):
    from optionframe.sources.tables import read_table
    current = market.chain_latest_snapshot(read_table(spark, sf_small, "option_chain"))
    plan = market.chain_side_filter(current, "put")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(option_type,put)" in plan
