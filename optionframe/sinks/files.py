"""File outputs: chain snapshots, result CSVs, scenario reports and price logs.

Result CSVs are single files named after their ticker and side.  The other
writers lay files out in one folder per ticker and side (or per spec, or per log),
and replace only the folders they have new rows for (dynamic partition
overwrite) unless they append.  Each has a
reader that returns the files as written, for checks and downstream jobs.

Rows of one output file are routed to one task and sorted there, so a file
is written by a single task in its final order; a file's size is bounded by
one request (result CSVs), one spec (reports) or one ticker-day (snapshots).
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optionframe.functions.formatting import fixed as fixed_decimals
from optionframe.operators.market import CHAIN_COLUMNS, CURRENT_CHAIN_SQL
from optionframe.operators.matching import listed_expiries


def fixed(c: Column, decimals: int) -> Column:
    """Number text with exactly ``decimals`` decimals, rounded on the exact
    binary value; NULL (an empty field) when not finite."""
    return fixed_decimals(c, decimals)


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str,
                          header: bool = True) -> None:
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols))
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.text(path)


def _file_lines(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """Every line of the files under ``path`` that match ``names``, numbered from 1 within its file.

    Partition columns of the folder layout are kept.  Large files are read in
    splits by many tasks: a line's number is its place in its split plus the
    lines of the splits before it, which only their counts tell.
    """
    # Ids rise by one from line to line within a split.
    raw = spark.read.option("lineSep", "\n").option("pathGlobFilter", names).text(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_mtime"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
              .select("_file", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_offset")))
    return (raw.join(splits, ["_file", "_split"])
            .withColumn("line_no", F.col("_id") + F.col("_offset"))
            .withColumnRenamed("value", "line").drop("_split", "_id", "_offset"))


def write_named_files(rows: DataFrame, path: str, header: bool = False) -> None:
    """Write one CSV file ``<path>/<file>`` for each value of the column ``file``.

    The rows of a file must lie in one partition, in their final order.  Files are
    written to a staging folder below ``path`` and moved to their names once all are complete.
    An older file of a name is replaced in one step, so readers find either the old or the new one.
    """
    spark = rows.sparkSession
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    rows.write.partitionBy("file").option("header", header).csv(staging)
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    store = hadoop.Path(staging).getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(store.getUri(), conf)
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    for folder in store.listStatus(hadoop.Path(staging)):
        name = folder.getPath().getName()
        if name.startswith("file="):
            part, = (f.getPath() for f in store.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            context.rename(part, hadoop.Path(path, unquote(name.removeprefix("file="))), replace)
    store.delete(hadoop.Path(staging), True)


# ---------------------------------------------------------------- chain snapshots

SNAPSHOT_FILE_COLUMNS = ["row_no", "snapshot_date", "fetched_at", "expiry", "contract_symbol", "strike", "iv",
                         "last_price", "bid", "ask", "volume", "open_interest"]


def latest_day(chain: DataFrame) -> DataFrame:
    """The current chain of each ticker's and side's latest snapshot day, from the whole or the current chain.

    The days are found from the keys alone.  What is broadcast has one row for each
    expiry listed on a latest day, so older days are dropped as they are read.
    """
    newest = (listed_expiries(chain).groupBy("ticker", "option_type")
              .agg(F.max_by(F.struct("valuation_date", "listed"), "valuation_date").alias("_day"))
              .select("ticker", "option_type", F.col("_day.valuation_date").alias("snapshot_date"),
                      F.inline("_day.listed")))
    key = ["ticker", "option_type", "snapshot_date", "expiry", "fetched_at"]
    return chain.join(F.broadcast(newest), key, "left_semi").select(*CHAIN_COLUMNS).distinct()


def write_chain_snapshot(chain: DataFrame, path: str) -> None:
    """Save, per ticker and side, the current chain of its latest snapshot day (see ``latest_day``).

    Doubles are written with exactly four decimals and NULL or NaN as an empty
    field.  A pair's folder is replaced when it has rows; other pairs' folders
    are left alone.
    """
    out = latest_day(chain).select(
        "ticker", "option_type", F.col("row_no").cast("string").alias("row_no"),
        F.col("snapshot_date").cast("string").alias("snapshot_date"),
        F.col("fetched_at").cast("string").alias("fetched_at"),
        F.col("expiry").cast("string").alias("expiry"), "contract_symbol",
        *[fixed(F.col(c), 4).alias(c) for c in ("strike", "iv", "last_price", "bid", "ask")],
        F.col("volume").cast("string").alias("volume"),
        F.col("open_interest").cast("string").alias("open_interest"),
        F.col("row_no").alias("_order"))
    ordered = (out.repartition("ticker", "option_type")
               .sortWithinPartitions("ticker", "option_type", "_order")
               .drop("_order"))
    _overwrite_partitions(ordered, path, ["ticker", "option_type"], "csv")


def read_chain_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The saved snapshots as text, one row per data line."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SNAPSHOT_FILE_COLUMNS]
                          + [T.StructField("ticker", T.StringType()),
                             T.StructField("option_type", T.StringType())])
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select("ticker", "option_type", *SNAPSHOT_FILE_COLUMNS)


# ---------------------------------------------------------------- result CSVs

RESULT_HEADER = ["DATE", "VARIATION", "PRICE", "STRIKE PRICE"]


def result_file_name(ticker: Column, option_type: Column) -> Column:
    """'<TICKER>_MC_Call_Result.csv' or '<TICKER>_MC_Put_Result.csv'."""
    side = F.when(option_type == "call", F.lit("Call")).otherwise(F.lit("Put"))
    return F.concat(ticker, F.lit("_MC_"), side, F.lit("_Result.csv"))


def latest_requests(prices: DataFrame, intake: DataFrame | None = None) -> DataFrame:
    """The request that each ticker's and side's file shows: the highest request id with prices.

    With ``intake`` (request outcomes) it is the highest *ok* request with a
    matched expiry on the side, even when it produced no rows.
    """
    if intake is None:
        asked = prices
    else:
        sides = F.array(*[F.when(F.col(f"{side}_expiry").isNotNull(), F.lit(side)) for side in ("call", "put")])
        asked = (intake.filter(F.col("status") == "ok")
                 .select("request_id", "ticker", F.explode(F.array_compact(sides)).alias("option_type")))
    return asked.groupBy("ticker", "option_type").agg(F.max("request_id").alias("request_id"))


def write_results(prices: DataFrame, path: str, intake: DataFrame | None = None) -> None:
    """One result CSV per ticker and side, 'DATE,VARIATION,PRICE,STRIKE PRICE'.

    Lines follow the file order (chain row, scenario, day); price has two
    decimals (empty when NULL) and strike its shortest decimal text.  A
    pair's file is replaced by the latest request's rows.  The header is a row
    like the others, so the file of a request without prices is replaced too.

    A run that fails leaves the old files as they are.
    """
    latest = latest_requests(prices, intake)
    name = result_file_name(F.col("ticker"), F.col("option_type")).alias("file")
    order = ["row_no", "variation_no", "day"]
    heads = latest.select(name, *[F.lit(c).alias(c) for c in RESULT_HEADER],
                          F.lit(-1).cast("long").alias("row_no"), F.lit(0).alias("variation_no"), F.lit(0).alias("day"))
    out = prices.join(latest, ["ticker", "option_type", "request_id"], "left_semi").select(
        name,
        F.col("date").cast("string").alias("DATE"),
        F.col("variation").alias("VARIATION"),
        fixed(F.col("price"), 2).alias("PRICE"),
        F.col("strike").cast("string").alias("STRIKE PRICE"), *order)
    ordered = (heads.unionByName(out).repartition("file")
               .sortWithinPartitions("file", *order).drop(*order))
    write_named_files(ordered, path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The result files read back: one row per line, the header as line 1,
    empty fields as NULL (as a CSV reader gives them)."""
    lines = _file_lines(spark, path, "*_MC_*_Result.csv")
    file = F.url_decode(F.replace(F.regexp_extract("_file", r"([^/]*)$", 1), F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(file, r"^(.*)_MC_(Call|Put)_Result\.csv$", 1)
    side = F.lower(F.regexp_extract(file, r"^(.*)_MC_(Call|Put)_Result\.csv$", 2))
    fields = F.split(F.col("line"), ",", -1)
    return lines.select(name.alias("ticker"), side.alias("option_type"), "line_no",
                        *[F.nullif(F.try_element_at(fields, F.lit(i + 1)), F.lit("")).alias(c)
                          for i, c in enumerate(["date", "variation", "price", "strike"])])


# ---------------------------------------------------------------- scenario reports

def write_scenario_reports(valued: DataFrame, path: str) -> None:
    """One report per spec: 'Date,Variation,Price', ordered by scenario then day."""
    out = valued.select(
        "spec_id",
        F.col("date").cast("string").alias("Date"),
        F.col("variation").alias("Variation"),
        fixed(F.col("price"), 2).alias("Price"),
        "variation_no", "day")
    ordered = (out.repartition("spec_id")
               .sortWithinPartitions("spec_id", "variation_no", "day")
               .drop("variation_no", "day"))
    _overwrite_partitions(ordered, path, ["spec_id"], "csv")


def read_scenario_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports read back: one row per line, the header as line 1."""
    lines = _file_lines(spark, path)
    fields = F.split(F.col("line"), ",", -1)
    return lines.select(F.col("spec_id").cast("long").alias("spec_id"), "line_no",
                        *[F.nullif(F.try_element_at(fields, F.lit(i + 1)), F.lit("")).alias(c)
                          for i, c in enumerate(["date", "variation", "price"])])


# ---------------------------------------------------------------- price logs

LOG_FILES = {"call": "Call Result.txt", "put": "Put Result.txt"}
_LAST = 2 ** 62


def append_price_log(curve: DataFrame, path: str) -> None:
    """Append one run of prices to the call log and the put log.

    Each side gets '<Side> Price: <price, 4 decimals> at <ISO date>' per row,
    ordered by spec then day, and an empty line ending the run.  Earlier runs
    are kept: every run adds its own part files.
    """
    side = F.when(F.col("option_type") == "call", F.lit("Call")).otherwise(F.lit("Put"))
    log = F.when(F.col("option_type") == "call", F.lit(LOG_FILES["call"])).otherwise(
        F.lit(LOG_FILES["put"]))
    lines = curve.select(
        log.alias("log"),
        F.concat(side, F.lit(" Price: "), F.coalesce(fixed(F.col("price"), 4), F.lit("")),
                 F.lit(" at "), F.col("date").cast("string")).alias("value"),
        F.col("spec_id").cast("long").alias("_spec"), F.col("day").cast("long").alias("_day"))
    spark = curve.sparkSession
    ends = spark.createDataFrame(
        [(name, "", _LAST, _LAST) for name in LOG_FILES.values()],
        "log string, value string, _spec long, _day long")
    ordered = (lines.unionByName(ends)
               .repartitionByRange("log", "_spec")
               .sortWithinPartitions("log", "_spec", "_day")
               .drop("_spec", "_day"))
    ordered.write.mode("append").partitionBy("log").text(path)


def read_price_logs(spark: SparkSession, path: str) -> DataFrame:
    """The logs read back, lines numbered from 1 per side across runs.

    Part files are ordered by run (earliest write first) and, within a run,
    by part number.
    """
    lines = _file_lines(spark, path)
    files = (lines.groupBy("log", "_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_mtime").alias("_mtime"))
             .withColumn("_run", F.regexp_extract(F.col("_file"), r"part-\d+-([0-9a-f-]+)", 1))
             .withColumn("_part", F.regexp_extract(F.col("_file"), r"part-(\d+)-", 1).cast("long")))
    run_time = Window.partitionBy("log", "_run")
    order = Window.partitionBy("log").orderBy("_run_time", "_run", "_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (files.withColumn("_run_time", F.min("_mtime").over(run_time))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
               .select("log", "_file", "_offset"))
    side = F.when(F.col("log") == LOG_FILES["call"], F.lit("call")).otherwise(F.lit("put"))
    return (lines.drop("_mtime").join(offsets, ["log", "_file"])
            .select(side.alias("option_type"), (F.col("_offset") + F.col("line_no")).alias("line_no"),
                    "line"))


def _sql_fixed(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN printf('%.4f', {x}) END"


# Reference SQL (DuckDB) for the saved chain snapshots as text rows.
CHAIN_SNAPSHOT_SQL = f"""
WITH c AS ({CURRENT_CHAIN_SQL}),
l AS (SELECT ticker, option_type, max(snapshot_date) AS snapshot_date FROM c GROUP BY ticker, option_type)
SELECT c.ticker, c.option_type, CAST(c.row_no AS VARCHAR) AS row_no,
  CAST(c.snapshot_date AS VARCHAR) AS snapshot_date,
  CAST(CAST(c.fetched_at AS TIMESTAMP) AS VARCHAR) AS fetched_at, CAST(c.expiry AS VARCHAR) AS expiry,
  c.contract_symbol, {_sql_fixed('c.strike')} AS strike, {_sql_fixed('c.iv')} AS iv,
  {_sql_fixed('c.last_price')} AS last_price, {_sql_fixed('c.bid')} AS bid, {_sql_fixed('c.ask')} AS ask,
  CAST(c.volume AS VARCHAR) AS volume, CAST(c.open_interest AS VARCHAR) AS open_interest
FROM c JOIN l ON l.ticker = c.ticker AND l.option_type = c.option_type AND l.snapshot_date = c.snapshot_date
"""
