"""Typing and validating pricing requests and hand-entered contracts."""

from __future__ import annotations

import datetime as dt

import rows
from optionframe.operators import intake


def _parsed(spark, data):
    out = intake.parse_requests(rows.requests(spark, data)).collect()
    return {r.request_id: r for r in out}


def test_tickers_and_sides_are_normalised(spark):
    got = _parsed(spark, [
        (1, "2024-01-03T10:00:00", "  aah6\t", "PUT", "4.31", "12-01-2024"),
        (2, "2024-01-03T10:00:00", " HVX0", " Call ", "4.31", "12-01-2024"),
        (3, "2024-01-03T10:00:00", "", None, "4.31", "12-01-2024"),
        (4, "2024-01-03T10:00:00", None, "Both ", "4.31", "12-01-2024"),
        (5, "2024-01-03T10:00:00", "x", "puts", "4.31", "12-01-2024"),
        (6, "2024-01-03T10:00:00", "x", "", "4.31", "12-01-2024"),
    ])
    assert (got[1].ticker, got[1].side) == ("AAH6", "put")
    assert (got[2].ticker, got[2].side) == (" HVX0", "call")
    assert (got[3].ticker, got[3].side) == (None, "both")
    assert (got[4].ticker, got[4].side) == (None, "both")
    assert got[5].side is None and got[6].side is None


def test_rates_must_be_finite_decimals(spark):
    texts = ["4.31", " 2.125 ", "-0.21", "3", "1e-1", ".5", "nan", "inf", "-inf", "1,25", "4.5%",
             "1d", "abc", "", None, "--1", "1e999", "x" * 120]
    got = _parsed(spark, [(i, "2024-01-03T10:00:00", "T", "call", t, "12-01-2024")
                          for i, t in enumerate(texts)])
    expect = [0.0431, 0.02125, -0.0021, 0.03, 0.001, 0.005] + [None] * 12
    for i, want in enumerate(expect):
        if want is None:
            assert got[i].rate is None, texts[i]
        else:
            assert abs(got[i].rate - want) < 1e-15, texts[i]


def test_expiry_dates(spark):
    texts = ["5-1-2024", "05-01-2024", " 12-01-2024 ", "29-02-2024", "31-02-2024", "12/01/2024",
             "2024-01-12", "1-13-2024", "next friday", "", None, "00-01-2024"]
    got = _parsed(spark, [(i, "2024-01-03T10:00:00", "T", "call", "1", t) for i, t in enumerate(texts)])
    expect = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 2, 29)]
    expect += [None] * 8
    assert [got[i].requested_expiry for i in range(len(texts))] == expect


def test_valuation_date_is_the_utc_day(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _parsed(spark, [(1, "2024-01-03T23:30:00", "T", "call", "1", "12-01-2024"),
                              (2, "2024-01-04T00:30:00", "T", "call", "1", "12-01-2024")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[1].valuation_date == dt.date(2024, 1, 3)
    assert got[2].valuation_date == dt.date(2024, 1, 4)


def test_copies_count_once(spark):
    data = [(7, "2024-01-03T10:00:00", "T", "call", "1", "12-01-2024")] * 3
    assert intake.parse_requests(rows.requests(spark, data)).count() == 1


def test_statuses_in_order(spark):
    data = [
        (1, "2024-01-03T10:00:00", "T", "call", "abc", "31-02-2024"),   # bad rate wins
        (2, "2024-01-03T10:00:00", "T", "junk", "1", "31-02-2024"),     # then bad date
        (3, "2024-01-03T10:00:00", "T", "junk", "1", "02-01-2024"),     # then expired
        (4, "2024-01-03T10:00:00", "T", "junk", "1", "03-01-2024"),     # expiry today passes; bad side
        (5, "2024-01-03T10:00:00", None, "call", "-0.1", "03-01-2024"),  # negative rate, null ticker: ok
    ]
    got = {r.request_id: r.status for r in
           intake.validate_requests(intake.parse_requests(rows.requests(spark, data))).collect()}
    assert got == {1: "bad_rate", 2: "bad_date", 3: "expired", 4: "bad_side", 5: "ok"}


def test_spec_intake(spark):
    data = [
        (1, " aah6 ", "Call ", 16.82, 19.0, 24.47, 2.91, "2024-03-05", "2024-03-27"),
        (2, "X", "PUT", 10.0, 9.0, 20.0, 1.0, "2024-03-05", "2024-03-05"),
        (3, "X", "straddle", 10.0, 9.0, 20.0, 1.0, "2024-03-05", "2024-03-01"),
        (4, "X", "put", None, 9.0, 20.0, 1.0, "2024-03-05", "2024-03-06"),
        (5, "X", "put", 10.0, -9.0, 20.0, 1.0, "2024-03-05", "2024-03-06"),
        (6, "X", "put", 10.0, 9.0, None, 1.0, "2024-03-05", "2024-03-06"),
        (7, "X", "put", 10.0, 9.0, 0.0, 1.0, "2024-03-05", "2024-03-06"),
        (7, "X", "put", 10.0, 9.0, 0.0, 1.0, "2024-03-05", "2024-03-06"),
    ]
    got = {r.spec_id: r for r in intake.spec_intake(rows.specs(spark, data)).collect()}
    assert len(got) == 7
    assert (got[1].ticker, got[1].option_type, got[1].days, got[1].status) == ("AAH6", "call", 22, "ok")
    assert abs(got[1].iv - 0.2447) < 1e-15 and abs(got[1].rate - 0.0291) < 1e-15
    assert [got[i].status for i in range(2, 8)] == ["no_days", "bad_type", "bad_inputs", "bad_inputs",
                                                    "bad_inputs", "ok"]
