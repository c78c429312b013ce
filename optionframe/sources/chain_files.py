"""Reading saved option chains: CSV folders, and flat files named after ticker and side.

The layout of the folders is the one ``sinks.files.write_chain_snapshot`` produces: one
folder per ticker and side (``ticker=<T>/option_type=<side>``), CSV files
with a header.  Every file is read against its own header, so files whose
columns come in another order, with extra columns or without ``row_no`` all
read the same.  Chain files hold numbers and symbols, never quoted commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionframe.functions.parsing import parse_decimal
from optionframe.operators.numbering import number_rows

CHAIN_SCAN_COLUMNS = ["ticker", "option_type", "row_no", "expiry", "strike", "iv"]


def read_chain(spark: SparkSession, path: str) -> DataFrame:
    """Typed chain rows of saved CSV folders.

    Expiry, strike and iv are typed by column name (empty gives NULL).
    ``row_no`` is read when the file has it, else rows are numbered from 0
    within ticker and side by expiry, strike, then iv.  Each file is read
    by one task; a saved file holds one ticker-side snapshot.
    """
    files = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace(F.col("value"), r"\r?\n\z", ""), r"\r?\n", -1)
    # Split each file and take its header before exploding, so a line carries
    # only the header and itself, never the file's whole text.
    split = files.select(F.col("ticker").cast("string").alias("ticker"),
                         F.col("option_type").cast("string").alias("option_type"),
                         lines.alias("_lines"))
    split = split.select("ticker", "option_type", "_lines",
                         F.split(F.element_at("_lines", 1), ",", -1).alias("_header"))
    exploded = (split.select("ticker", "option_type", "_header",
                             F.posexplode("_lines").alias("_pos", "_line"))
                .filter((F.col("_pos") > 0) & (F.col("_line") != "")))
    fields = F.split(F.col("_line"), ",", -1)

    def cell(name):
        position = F.array_position(F.col("_header"), name)
        return F.when(position > 0, F.try_element_at(fields, position.cast("int")))

    typed = exploded.select(
        "ticker", "option_type",
        cell("row_no").try_cast("long").alias("row_no"),
        F.try_to_date(cell("expiry"), "yyyy-MM-dd").alias("expiry"),
        parse_decimal(cell("strike")).alias("strike"),
        parse_decimal(cell("iv")).alias("iv"))
    given = typed.filter(F.col("row_no").isNotNull())
    missing = number_rows(typed.filter(F.col("row_no").isNull()).drop("row_no"),
                          ["ticker", "option_type"], ["expiry", "strike", "iv"], "row_no")
    return given.select(*CHAIN_SCAN_COLUMNS).unionByName(missing.select(*CHAIN_SCAN_COLUMNS))


FLAT_FILES = "*_{Call,Put}_Option_Data.csv"
_FLAT_NAME = r"([^/]*)_(Call|Put)_Option_Data\.csv$"


def read_flat_chains(spark: SparkSession, path: str) -> DataFrame:
    """Typed chain rows of the files ``<TICKER>_Call_Option_Data.csv`` and ``<TICKER>_Put_Option_Data.csv``.

    Other files in the folder are ignored.  Ticker and side come from the file's name; the
    columns ``Strike``, ``Expiry`` and ``IV`` are found in each file's own header, whatever
    their order, and other columns may hold quoted commas.  An empty field gives NULL.
    ``row_no`` counts from 0 within a file by expiry, strike, then iv, NULL first; equal
    lines are rows of their own.  Large files are read in splits by many tasks.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("pathGlobFilter", FLAT_FILES).text(path)
             .select(F.regexp_extract(name, _FLAT_NAME, 1).alias("ticker"),
                     F.lower(F.regexp_extract(name, _FLAT_NAME, 2)).alias("option_type"), "value")
             .filter("value <> ''"))
    # A header is the only line that names the columns.  One row a file.
    named = F.col("value").contains("Strike") & F.col("value").contains("Expiry") & F.col("value").contains("IV")
    headers = lines.filter(named)
    width = headers.agg(F.coalesce(F.max(F.size(F.split("value", ","))), F.lit(1))).first()[0]

    def fields(value):
        parsed = F.from_csv(value, ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    places = headers.select("ticker", "option_type", *[F.array_position(fields("value"), c).cast("int").alias(c)
                                                       for c in ("Strike", "Expiry", "IV")])
    rows = lines.filter(~named).withColumn("_fields", fields("value")).join(places, ["ticker", "option_type"])
    typed = rows.select(
        "ticker", "option_type",
        F.try_to_date(F.substring(F.get("_fields", F.col("Expiry") - 1), 1, 10), "yyyy-MM-dd").alias("expiry"),
        parse_decimal(F.get("_fields", F.col("Strike") - 1)).alias("strike"),
        parse_decimal(F.get("_fields", F.col("IV") - 1)).alias("iv"))
    return number_rows(typed, ["ticker", "option_type"], ["expiry", "strike", "iv"], "row_no").select(*CHAIN_SCAN_COLUMNS)
