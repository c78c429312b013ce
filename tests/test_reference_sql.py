"""Deterministic queries compared with reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from optionframe import jobs
from optionframe.operators import chain_changes, volatility_fill


def test_chain_snapshot_files_match_reference_sql(spark, sf_mid):
    from optionframe.sinks import files
    assert_same_rows(jobs.chain_snapshot_sink(spark, sf_mid), sf_mid, files.CHAIN_SNAPSHOT_SQL)
