"""File outputs: write, read back, replace and append."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import rows
from optionframe.operators import market
from optionframe.sinks import files
from optionframe.sources.chain_files import read_chain, read_flat_chains

PRICE_SCHEMA = ("request_id long, ticker string, option_type string, row_no long, "
                "contract_symbol string, expiry date, strike double, variation_no int, "
                "variation string, day int, t double, date date, price double")


def _prices(spark, data):
    full = [(rid, tk, side, row, f"{tk}{row}", dt.date(2024, 2, 1), strike, 0, "Original", day,
             day / 365, dt.date(2024, 1, 3) + dt.timedelta(days=day), price)
            for rid, tk, side, row, strike, day, price in data]
    return spark.createDataFrame(full, PRICE_SCHEMA)


def test_result_files(spark, scratch_dir):
    prices = _prices(spark, [
        (1, "AAA", "call", 0, 140.0, 1, 9.5),
        (2, "AAA", "call", 1, 142.5, 2, 2.675),
        (2, "AAA", "call", 0, 140.0, 2, None),
        (2, "AAA", "call", 0, 140.0, 1, 10.0),
        (3, "BBB", "put", 0, 20.0, 1, 0.125),
    ])
    path = f"{scratch_dir}/results"
    files.write_results(prices, path)
    got = files.read_results(spark, path).orderBy("ticker", "line_no").collect()
    aaa = [(r.line_no, r.date, r.variation, r.price, r.strike) for r in got if r.ticker == "AAA"]
    assert aaa == [(1, "DATE", "VARIATION", "PRICE", "STRIKE PRICE"),
                   (2, "2024-01-04", "Original", "10.00", "140.0"),
                   (3, "2024-01-05", "Original", None, "140.0"),
                   (4, "2024-01-05", "Original", "2.67", "142.5")]
    assert open(f"{path}/AAA_MC_Call_Result.csv").readline() == "DATE,VARIATION,PRICE,STRIKE PRICE\n"
    assert sorted(n for n in os.listdir(path) if n[0] != ".") == ["AAA_MC_Call_Result.csv", "BBB_MC_Put_Result.csv"]
    # a later run for AAA replaces AAA's file and leaves BBB's alone
    files.write_results(_prices(spark, [(9, "AAA", "call", 0, 150.0, 1, 1.0)]), path)
    again = files.read_results(spark, path)
    assert again.filter("ticker = 'AAA'").count() == 2
    assert again.filter("ticker = 'BBB'").count() == 2


def test_latest_ok_request_without_rows_leaves_only_the_header(spark, scratch_dir):
    prices = _prices(spark, [(1, "AAA", "call", 0, 140.0, 1, 9.5)])
    day = dt.date(2024, 2, 2)
    intake = spark.createDataFrame(
        [(1, "AAA", "ok", day, None), (2, "AAA", "ok", day, None), (3, "AAA", "bad_rate", None, None)],
        "request_id long, ticker string, status string, call_expiry date, put_expiry date")
    path = f"{scratch_dir}/results"
    files.write_results(prices, path)
    assert files.read_results(spark, path).count() == 2
    files.write_results(prices, path, intake)
    assert [(r.line_no, r.date) for r in files.read_results(spark, path).collect()] == [(1, "DATE")]


def test_scenario_reports(spark, scratch_dir):
    data = [(7, v, d, "Original" if v == 0 else str(v), "put", dt.date(2024, 1, 3) + dt.timedelta(days=d),
             None if (v, d) == (1, 2) else 1.005 + v) for v in (1, 0) for d in (2, 1)]
    valued = spark.createDataFrame(data, "spec_id long, variation_no int, day int, variation string, "
                                         "option_type string, date date, price double")
    files.write_scenario_reports(valued, f"{scratch_dir}/r")
    got = [(r.line_no, r.date, r.variation, r.price) for r in
           files.read_scenario_reports(spark, f"{scratch_dir}/r").orderBy("line_no").collect()]
    assert got[0] == (1, "Date", "Variation", "Price")
    assert [g[1:3] for g in got[1:]] == [("2024-01-04", "Original"), ("2024-01-05", "Original"),
                                         ("2024-01-04", "1"), ("2024-01-05", "1")]
    assert got[4][3] is None


def test_price_logs_append(spark, scratch_dir):
    curve = spark.createDataFrame(
        [(2, "put", 1, dt.date(2024, 3, 5), 0.5), (1, "put", 2, dt.date(2024, 3, 6), 0.25),
         (1, "put", 1, dt.date(2024, 3, 5), 0.2), (1, "call", 1, dt.date(2024, 3, 5), 1.23456)],
        "spec_id long, option_type string, day int, date date, price double")
    path = f"{scratch_dir}/logs"
    files.append_price_log(curve, path)
    got = files.read_price_logs(spark, path).orderBy("option_type", "line_no").collect()
    puts = [r.line for r in got if r.option_type == "put"]
    assert puts == ["Put Price: 0.2000 at 2024-03-05", "Put Price: 0.2500 at 2024-03-06",
                    "Put Price: 0.5000 at 2024-03-05", ""]
    assert [r.line for r in got if r.option_type == "call"] == ["Call Price: 1.2346 at 2024-03-05", ""]
    files.append_price_log(curve, path)
    twice = files.read_price_logs(spark, path).filter("option_type = 'put'").orderBy("line_no").collect()
    assert [r.line for r in twice] == puts + puts
    assert [r.line_no for r in twice] == list(range(1, 9))


def test_chain_snapshot_round_trip(spark, scratch_dir):
    chain = rows.chain(spark, [
        ("AAA", "2024-01-02", "2024-01-02T10:00:00", "call", 0, "2024-01-12", 9.0, 0.3),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 0, "2024-01-12", 9.5, float("nan")),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "call", 1, "2024-01-19", 10.125, 0.123456),
        ("AAA", "2024-01-03", "2024-01-03T10:00:00", "put", 0, "2024-01-12", 9.5, None),
    ])
    path = f"{scratch_dir}/snap"
    files.write_chain_snapshot(market.chain_latest_snapshot(chain), path)
    got = {(r.option_type, r.row_no): r for r in files.read_chain_snapshot(spark, path).collect()}
    assert set(got) == {("call", "0"), ("call", "1"), ("put", "0")}
    assert got[("call", "0")].snapshot_date == "2024-01-03" and got[("call", "0")].iv is None
    assert (got[("call", "1")].strike, got[("call", "1")].iv) == ("10.1250", "0.1235")
    scanned = {(r.option_type, r.row_no): r for r in read_chain(spark, path).collect()}
    assert scanned[("call", 1)].strike == 10.125 and scanned[("call", 1)].expiry == dt.date(2024, 1, 19)


def test_chain_snapshot_of_the_whole_chain(spark, scratch_dir):
    """Replaced downloads, copies and older days stay out, though nothing has reduced the chain before."""
    old, new = "2024-01-03T10:00:00", "2024-01-03T15:00:00"
    chain = rows.chain(spark, [
        ("AAA", "2024-01-02", "2024-01-02T10:00:00", "call", 0, "2024-01-12", 8.0, 0.3),
        ("AAA", "2024-01-02", "2024-01-02T10:00:00", "put", 0, "2024-01-12", 8.5, 0.3),
        ("AAA", "2024-01-03", old, "call", 0, "2024-01-12", 9.0, 0.3),
        ("AAA", "2024-01-03", old, "put", 0, "2024-01-12", 9.0, 0.3),
        ("AAA", "2024-01-03", new, "call", 0, "2024-01-12", 9.5, 0.3),
        ("AAA", "2024-01-03", new, "call", 0, "2024-01-12", 9.5, 0.3),
        ("AAA", "2024-01-03", old, "call", 1, "2024-01-19", 10.0, 0.3),
    ])
    files.write_chain_snapshot(chain, f"{scratch_dir}/snap")
    got = sorted((r.option_type, r.row_no, r.snapshot_date, r.strike) for r in files.read_chain_snapshot(spark, f"{scratch_dir}/snap").collect())
    # The later download lists no puts any more, so the puts of the day before are the latest.
    assert got == [("call", "0", "2024-01-03", "9.5000"), ("call", "1", "2024-01-03", "10.0000"), ("put", "0", "2024-01-02", "8.5000")]


def test_chain_scan_reads_columns_by_name(spark, scratch_dir):
    base = f"{scratch_dir}/chains"
    os.makedirs(f"{base}/ticker=AAA/option_type=call")
    with open(f"{base}/ticker=AAA/option_type=call/part-0.csv", "w") as fh:
        fh.write("iv,extra,strike,expiry,bid\n0.2,x,10.0,2024-01-19,1\n0.3,y,9.0,2024-01-19,2\n"
                 ",z,9.0,2024-01-12,3\n")
    got = sorted((r.row_no, r.expiry.isoformat(), r.strike, r.iv) for r in read_chain(spark, base).collect())
    assert got == [(0, "2024-01-12", 9.0, None), (1, "2024-01-19", 9.0, 0.3), (2, "2024-01-19", 10.0, 0.2)]
    os.makedirs(f"{base}/ticker=BBB/option_type=put")
    with open(f"{base}/ticker=BBB/option_type=put/part-0.csv", "w") as fh:
        fh.write("strike,row_no,iv,expiry\n5.0,7,0.1,2024-01-12\n")
    rows_ = {r.ticker: r for r in read_chain(spark, base).collect() if r.ticker == "BBB"}
    assert rows_["BBB"].row_no == 7


def test_lines_of_files_read_in_splits(spark, scratch_dir):
    """Line numbers go on from split to split of a large log."""
    text = [f"line {i} " + "x" * (i % 90) if i % 7 else "" for i in range(5000)]
    os.makedirs(f"{scratch_dir}/lines")
    for name in ("a b+1.txt", "b.txt"):
        with open(f"{scratch_dir}/lines/{name}", "w") as fh:
            fh.write("\n".join(text) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = files._file_lines(spark, f"{scratch_dir}/lines")
        assert lines.rdd.getNumPartitions() > 1
        got = sorted((r._file, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [(no, line) for _, no, line in got] == [(i + 1, line) for i, line in enumerate(text)] * 2


def test_a_failed_write_leaves_the_old_result_file(spark, scratch_dir):
    path = f"{scratch_dir}/results"
    files.write_results(_prices(spark, [(1, "AAA", "call", 0, 140.0, 1, 9.5)]), path)
    broken = _prices(spark, [(2, "AAA", "call", 0, 140.0, 1, 1.0)]).withColumn("price", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        files.write_results(broken, path)
    assert [r.price for r in files.read_results(spark, path).orderBy("line_no").collect()] == ["PRICE", "9.50"]


def test_flat_chain_files(spark, scratch_dir):
    """Columns are found by name in each file, ticker and side in its name."""
    # Chain rows made up for the test.
    def save(name, text):
        with open(f"{scratch_dir}/{name}", "w") as fh:
            fh.write(text)
    save("AAA_Call_Option_Data.csv", "Strike,Expiry,Type,IV\n10.0000,2024-01-19,call,0.2000\n9.0000,2024-01-19,call,\n"
                                     "9.0000,2024-01-19,call,0.3000\n9.0000,2024-01-19,call,0.3000\n,2024-01-12,call,0.1000\n")
    save("B_C.1_Put_Option_Data.csv", 'JSON,IV,Type,Strike,Expiry,Bid\n"{""a"": 1, ""b"": 2}",0.5,put,7.5,2024-01-12,1\r\n')
    save("DDD_Put_Option_Data.csv", "Strike,Expiry,Type,IV\n")
    save("notes.csv", "Strike,Expiry,Type,IV\n1,2024-01-12,call,1\n")
    got = sorted(((r.ticker, r.option_type, r.row_no, r.expiry.isoformat(), r.strike, r.iv)
                  for r in read_flat_chains(spark, scratch_dir).collect()))
    assert got == [("AAA", "call", 0, "2024-01-12", None, 0.1), ("AAA", "call", 1, "2024-01-19", 9.0, None),
                   ("AAA", "call", 2, "2024-01-19", 9.0, 0.3), ("AAA", "call", 3, "2024-01-19", 9.0, 0.3),
                   ("AAA", "call", 4, "2024-01-19", 10.0, 0.2), ("B_C.1", "put", 0, "2024-01-12", 7.5, 0.5)]
