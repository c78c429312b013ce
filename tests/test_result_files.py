"""Result files loaded from a path."""

from __future__ import annotations

from pathlib import Path

import pytest

from optionframe import jobs
from optionframe.sinks import files
from optionframe.sources.result_files import load_result_files


def test_plain_files_below_a_folder(spark, scratch_dir):
    folder = Path(scratch_dir) / "old runs+1"
    (folder / "a b").mkdir(parents=True)
    head = "DATE,VARIATION,PRICE,STRIKE PRICE"
    call = folder / "a b" / "AAA_MC_Call_Result.csv"
    call.write_bytes(f"{head}\r\n2024-01-03,Original,1.50,100.0\r\n2024-01-03,Original,1.50,100.0\r\n".encode())
    (folder / "BBB_MC_Put_Result.csv").write_text(f"{head}\n2024-01-04,1,,90.0\n")
    (folder / "notes.csv").write_text("one,two\n")
    got = sorted(load_result_files(spark, str(folder)).collect())
    assert [(r.file_name, r.ticker, r.option_type, r.price, r.strike) for r in got] == [
        ("BBB_MC_Put_Result.csv", "BBB", "put", None, 90.0),
        *[("a b/AAA_MC_Call_Result.csv", "AAA", "call", 1.5, 100.0)] * 2]
    assert spark.table("callOption").count() == 2 and spark.table("PutOption").count() == 1
    assert {r.file_name for r in load_result_files(spark, str(call)).collect()} == {call.name}
    (folder / "CCC_MC_Put_Result.csv").write_text("2024-01-04,1\n")
    with pytest.raises(Exception, match="fewer than four fields"):
        load_result_files(spark, str(folder)).collect()


def test_files_written_by_the_valuation(spark, sf_small, scratch_dir):
    prices = jobs.chain_valuation(spark, sf_small, n=10)
    files.write_results(prices, scratch_dir)
    loaded = load_result_files(spark, scratch_dir)
    assert loaded.count() == files.read_results(spark, scratch_dir).where("line_no > 1").count() > 0
    assert loaded.where("not file_name like '%_MC_%_Result.csv' or date is null or strike is null").count() == 0
