"""The current opening quote per ticker and day, kept up to date from a
stream of published quotes.

A streaming aggregation keeps, per ticker-day, the latest published row and
the set of publication times seen (its size is the number of revisions); a
correction arriving after later days' quotes simply updates its own key.
No watermark is set, so no late row is dropped.  Each micro-batch's updated
keys are merged into a Parquet table partitioned by quote date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from optionframe.functions.parsing import usable_price
from optionframe.operators.market import QUOTE_COLUMNS
from optionframe.sinks.tables import merge_into
from optionframe.sources.tables import OPEN_QUOTES

QUOTE_TABLE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("quote_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("revisions", T.LongType()),
    T.StructField("usable", T.BooleanType()),
])


def start_quote_stream(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the current quote of every ticker-day seen so far."""
    reader = spark.readStream.schema(OPEN_QUOTES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    quotes = reader.parquet(source_dir)
    state = (quotes.groupBy("ticker", "quote_date")
             .agg(F.max_by(F.struct("open", "published_at", "source"), "published_at").alias("latest"),
                  F.collect_set("published_at").alias("seen")))

    def write(batch: DataFrame, batch_id: int) -> None:
        current = batch.select(
            "ticker", "quote_date", "latest.open", "latest.published_at", "latest.source",
            F.size("seen").cast("long").alias("revisions"),
            usable_price(F.col("latest.open")).alias("usable"))
        merge_into(current, table, ["ticker", "quote_date"], ["revisions", "published_at"],
                   "quote_date")

    writer = (state.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{checkpoint_dir}/quote_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quote_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(QUOTE_TABLE_SCHEMA).parquet(table).select(*QUOTE_COLUMNS)


def run_quote_stream(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str,
                     max_files: int | None = None) -> DataFrame:
    """Process every quote file available now; return the current-quote table."""
    query = start_quote_stream(spark, source_dir, table, checkpoint_dir, max_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_quote_table(spark, table)
