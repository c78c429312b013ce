"""Declared schemas of the input tables, and a reader that applies them.

Parquet columns are bound by name, so a file with extra or reordered columns
reads the same; a column of the wrong type fails fast instead of being
silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("rate_pct", T.StringType()),
    T.StructField("expiry_text", T.StringType()),
])

OPEN_QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("quote_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

OPTION_CHAIN = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("option_type", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("contract_symbol", T.StringType()),
    T.StructField("expiry", T.DateType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("iv", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open_interest", T.LongType()),
])

SHOCK_STEPS = T.StructType([
    T.StructField("shock_set", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("d_strike", T.DoubleType()),
    T.StructField("d_iv", T.DoubleType()),
    T.StructField("d_spot", T.DoubleType()),
    T.StructField("d_rate", T.DoubleType()),
])

CONTRACT_SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("option_type", T.StringType()),
    T.StructField("spot", T.DoubleType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("iv_pct", T.DoubleType()),
    T.StructField("rate_pct", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("expiry_date", T.DateType()),
])

RESULT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "pricing_requests": PRICING_REQUESTS,
    "open_quotes": OPEN_QUOTES,
    "option_chain": OPTION_CHAIN,
    "shock_steps": SHOCK_STEPS,
    "contract_specs": CONTRACT_SPECS,
    "result_lines": RESULT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
