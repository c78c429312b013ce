"""Streams of requests and quotes: equal to the batch results, across restarts."""

from __future__ import annotations

from pathlib import Path

import rows
from optionframe.operators import intake, market
from optionframe.streaming import quotes as quote_stream
from optionframe.streaming import requests as request_stream

REQUESTS = [
    (1, "2024-01-03T10:00:00", "aaa", "call", "1.0", "12-01-2024", "2024-01-03T10:00:01"),
    (2, "2024-01-03T10:05:00", "AAA", "both", "abc", "12-01-2024", "2024-01-03T10:05:01"),
    (3, "2024-01-03T10:10:00", "AAA", "put", "1.0", "15-01-2024", "2024-01-03T10:10:01"),
    (4, "2024-01-03T09:00:00", "AAA", "both", "2.0", "19-01-2024", "2024-01-03T16:00:00"),
]


def _stage(spark, frame, folder):
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_request_intake_survives_restart(spark, scratch_dir):
    source, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = rows.requests(spark, REQUESTS[:2])
    _stage(spark, first, source)
    request_stream.run_request_intake(spark, source, out, ckpt, max_files=1)
    # later files: a late copy of request 1 and the remaining requests
    _stage(spark, rows.requests(spark, [REQUESTS[0], REQUESTS[2]]), source)
    _stage(spark, rows.requests(spark, [REQUESTS[3], REQUESTS[3]]), source)
    got = request_stream.run_request_intake(spark, source, out, ckpt, max_files=1).collect()
    assert sorted(r.request_id for r in got) == [1, 2, 3, 4]
    batch = intake.validate_requests(intake.parse_requests(rows.requests(spark, REQUESTS)))
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in batch.collect())
    # a rerun with nothing new changes nothing
    again = request_stream.run_request_intake(spark, source, out, ckpt, max_files=1)
    assert again.count() == 4


def test_quote_stream_takes_late_corrections(spark, scratch_dir):
    data = [
        ("AAA", "2024-01-03", 10.0, "2024-01-03T09:30:00", "primary"),
        ("AAA", "2024-01-04", 11.0, "2024-01-04T09:30:00", "primary"),
        ("AAA", "2024-01-03", 0.0, "2024-01-03T12:00:00", "primary"),
        ("AAA", "2024-01-03", 10.2, "2024-01-05T08:00:00", "consolidated"),
        ("AAA", "2024-01-03", 10.2, "2024-01-05T08:00:00", "consolidated"),
    ]
    source, table, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for i in range(0, len(data), 2):
        _stage(spark, rows.quotes(spark, data[i:i + 2]), source)
        quote_stream.run_quote_stream(spark, source, table, ckpt, max_files=1)
    got = {r.quote_date.isoformat(): r for r in quote_stream.read_quote_table(spark, table).collect()}
    assert (got["2024-01-03"].open, got["2024-01-03"].revisions, got["2024-01-03"].usable) == (10.2, 3, True)
    batch = {r.quote_date.isoformat(): tuple(r) for r in
             market.latest_open_quote(rows.quotes(spark, data)).collect()}
    assert {k: tuple(v) for k, v in got.items()} == batch


def test_days_of_market_data_have_few_files(spark, scratch_dir):
    days = [f"2024-01-{d:02}" for d in range(2, 8)]
    tickers = [f"T{i}" for i in range(40)]
    rows.quotes(spark, [(t, d, 10.0, f"{d}T09:30:00", "primary") for d in days for t in tickers]).write.parquet(f"{scratch_dir}/open_quotes.parquet")
    rows.chain(spark, [(t, d, f"{d}T09:00:00", "call", 0, "2024-01-12", 9.0, 0.3) for d in days for t in tickers]).write.parquet(f"{scratch_dir}/option_chain.parquet")
    request_stream.stage_market_data(spark, scratch_dir, f"{scratch_dir}/out")
    quote_stream.run_quote_stream(spark, f"{scratch_dir}/open_quotes.parquet", f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    for folder in ("out/market/quotes", "out/market/chain", "table"):
        assert len(list(Path(scratch_dir, folder).rglob("part-*.parquet"))) == len(days), folder
