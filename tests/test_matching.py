"""Spot join, forward as-of expiry match, unmatched requests and final outcomes."""

from __future__ import annotations

import datetime as dt

import rows
from optionframe.operators import horizon, intake, market, matching


def _frames(spark):
    req = rows.requests(spark, [
        (1, "2024-01-03T10:00:00", "aaa", "call", "1.0", "12-01-2024"),   # exact expiry
        (2, "2024-01-03T10:00:00", "AAA", "both", "1.0", "15-01-2024"),   # next listed: 01-19
        (3, "2024-01-03T10:00:00", "AAA", "put", "1.0", "26-01-2024"),    # nothing listed after
        (4, "2024-01-03T10:00:00", "BBB", "call", "1.0", "12-01-2024"),   # quote not usable
        (5, "2024-01-03T10:00:00", "CCC", "call", "1.0", "12-01-2024"),   # no quote at all
        (6, "2024-01-03T10:00:00", None, "call", "1.0", "12-01-2024"),    # null ticker
        (7, "2024-01-03T10:00:00", "AAA", "put", "abc", "12-01-2024"),    # rejected
        (8, "2024-01-03T10:00:00", "AAA", None, "1.0", "13-01-2024"),     # calls only listed at 01-19
    ])
    quotes = rows.quotes(spark, [
        ("AAA", "2024-01-03", 10.0, "2024-01-03T09:30:00", "primary"),
        ("BBB", "2024-01-03", 0.0, "2024-01-03T09:30:00", "primary"),
    ])
    chain = rows.chain(spark, [
        ("AAA", "2024-01-03", "2024-01-03T09:00:00", "call", 0, "2024-01-12", 9.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T09:00:00", "call", 1, "2024-01-12", 9.0, 0.35),
        ("AAA", "2024-01-03", "2024-01-03T09:00:00", "call", 2, "2024-01-19", 10.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T09:00:00", "put", 0, "2024-01-12", 10.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T09:00:00", "put", 1, "2024-01-19", 10.0, 0.3),
        ("BBB", "2024-01-03", "2024-01-03T09:00:00", "call", 0, "2024-01-12", 9.0, 0.3),
    ])
    parsed = intake.parse_requests(req)
    validated = intake.validate_requests(parsed)
    valid = intake.valid_requests(validated)
    spots = matching.spot_join(valid, market.latest_open_quote(quotes))
    matches = matching.expiry_asof_join(matching.match_expiries(valid, chain), chain)
    return parsed, validated, valid, spots, matches


def test_forward_asof_match(spark):
    _, _, _, _, matches = _frames(spark)
    got = sorted((r.request_id, r.option_type, r.row_no, r.expiry.isoformat()) for r in matches.collect())
    assert got == [(1, "call", 0, "2024-01-12"), (1, "call", 1, "2024-01-12"),
                   (2, "call", 2, "2024-01-19"), (2, "put", 1, "2024-01-19"),
                   (4, "call", 0, "2024-01-12"),
                   (8, "call", 2, "2024-01-19"), (8, "put", 1, "2024-01-19")]


def test_outcomes(spark):
    parsed, validated, valid, spots, matches = _frames(spark)
    assert sorted(r.request_id for r in spots.collect()) == [1, 2, 3, 8]
    unmatched = {r.request_id: r.status for r in
                 matching.unmatched_requests(valid, spots, matches).collect()}
    assert unmatched == {3: "no_chain", 4: "no_quote", 5: "no_quote", 6: "no_quote"}
    final = {r.request_id: r for r in
             matching.request_intake(parsed, validated, matching.unmatched_requests(valid, spots, matches),
                                     matches).collect()}
    assert {k: v.status for k, v in final.items()} == {
        1: "ok", 2: "ok", 3: "no_chain", 4: "no_quote", 5: "no_quote", 6: "no_quote",
        7: "bad_rate", 8: "ok"}
    assert (final[2].call_expiry, final[2].put_expiry) == (dt.date(2024, 1, 19), dt.date(2024, 1, 19))
    assert (final[1].call_expiry, final[1].put_expiry) == (dt.date(2024, 1, 12), None)
    assert final[4].call_expiry is None


def test_matched_contracts_and_horizon(spark):
    _, _, _, spots, matches = _frames(spark)
    contracts = matching.matched_contracts(matches, spots)
    got = {(r.request_id, r.option_type, r.row_no): r for r in contracts.collect()}
    assert len(got) == 6   # request 4 has no spot
    assert got[(1, "call", 1)].spot == 10.0 and got[(1, "call", 1)].rate == 0.01
    grid = horizon.horizon_expand(contracts).collect()
    # D is the asked expiry minus the valuation date, not the matched one
    days = sorted(r.day for r in grid if (r.request_id, r.option_type, r.row_no) == (2, "call", 2))
    assert days == list(range(1, 13))
    no_expiry = horizon.horizon_expand(contracts, include_expiry=False).collect()
    assert len(no_expiry) == len(grid) - 6
