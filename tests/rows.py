"""Builders of small input tables for tests, and the folder of larger ones.  All rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from optionframe.sources.tables import (
    CONTRACT_SPECS,
    OPEN_QUOTES,
    OPTION_CHAIN,
    PRICING_REQUESTS,
    RESULT_LINES,
    SHOCK_STEPS,
)

UTC = dt.timezone.utc


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def requests(spark, rows):
    """rows: (request_id, requested_at, ticker, side, rate_pct, expiry_text[, received_at])."""
    full = []
    for r in rows:
        received = r[6] if len(r) > 6 else r[1]
        full.append((r[0], ts(r[1]), ts(received), r[2], r[3], r[4], r[5]))
    return spark.createDataFrame(full, PRICING_REQUESTS)


def quotes(spark, rows):
    """rows: (ticker, quote_date, open, published_at, source)."""
    return spark.createDataFrame([(t, d(q), o, ts(p), s) for t, q, o, p, s in rows], OPEN_QUOTES)


def chain(spark, rows):
    """rows: (ticker, snapshot_date, fetched_at, option_type, row_no, expiry, strike, iv)."""
    full = []
    for t, snap, fetched, side, row_no, expiry, strike, iv in rows:
        symbol = f"{t}{expiry.replace('-', '')[2:]}{side[0].upper()}{int(round(strike * 1000)):08d}"
        full.append((t, d(snap), ts(fetched), side, row_no, symbol, d(expiry), strike, iv,
                     None, None, None, None, None))
    return spark.createDataFrame(full, OPTION_CHAIN)


def specs(spark, rows):
    """rows: (spec_id, ticker, option_type, spot, strike, iv_pct, rate_pct, start_date, expiry_date)."""
    return spark.createDataFrame([r[:7] + (d(r[7]), d(r[8])) for r in rows], CONTRACT_SPECS)


def shocks(spark, rows):
    return spark.createDataFrame(rows, SHOCK_STEPS)


def lines(spark, files: dict[str, list[str]], written_at: dict[str, str] | None = None):
    """Result-file lines of the given files, numbered from 1."""
    written_at = written_at or {}
    rows = []
    for name, content in files.items():
        when = ts(written_at.get(name, "2024-01-05T12:00:00"))
        rows += [(name, i + 1, text, when) for i, text in enumerate(content)]
    return spark.createDataFrame(rows, RESULT_LINES)
