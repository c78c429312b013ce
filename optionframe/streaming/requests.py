"""Pricing requests as a stream.

Requests arrive as files in a folder, in the order they were received.
Each request id is handled once, when first seen: ``dropDuplicates`` keeps
the ids seen so far as keyed state (no watermark, so no late copy is ever
mistaken for a new request), and the checkpoint makes a restarted query
resume exactly where it stopped.  Every micro-batch is written into its own
``batch_id`` partition with dynamic overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from optionframe.operators import intake, market, matching
from optionframe.plans.chain import CHAIN_VALUATION_COLUMNS, chain_valuation
from optionframe.sources.tables import PRICING_REQUESTS, read_table


def _request_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(PRICING_REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir).dropDuplicates(["request_id"])


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=("batch_id",)) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_request_intake(spark: SparkSession, source_dir: str, out_dir: str,
                         checkpoint_dir: str, max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Validate requests as they arrive.

    Output ``<out_dir>/requests/outcome=valid`` is the table of valid
    requests and ``outcome=quarantine`` holds the rejected ones with their
    status.
    """
    validated = intake.validate_requests(intake.parse_request_rows(
        _request_stream(spark, source_dir, max_files)))
    outcome = F.when(F.col("status") == "ok", F.lit("valid")).otherwise(F.lit("quarantine"))
    target = f"{out_dir}/requests"

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("outcome", outcome), target, batch_id, ("outcome", "batch_id"))

    writer = (validated.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{checkpoint_dir}/request_intake"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_request_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """All validated requests written by the intake stream."""
    return (spark.read.parquet(f"{out_dir}/requests")
            .select(*intake.VALIDATED_REQUEST_COLUMNS))


def run_request_intake(spark: SparkSession, source_dir: str, out_dir: str,
                       checkpoint_dir: str, max_files: int | None = None) -> DataFrame:
    """Process every request file available now; return the validated requests."""
    _run(start_request_intake(spark, source_dir, out_dir, checkpoint_dir, max_files))
    return read_request_intake(spark, out_dir)


def stage_market_data(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Materialise the current quotes and the current chain for the stream.

    Both are written partitioned by day, so each micro-batch reads only the
    days of its requests (dynamic partition pruning on the join).  The rows of a day
    are brought together first, so it has few files however many tasks there are.
    """
    market.latest_open_quote(read_table(spark, data_dir, "open_quotes")).hint("rebalance", "quote_date").write.mode(
        "overwrite").partitionBy("quote_date").parquet(f"{out_dir}/market/quotes")
    market.chain_latest_snapshot(read_table(spark, data_dir, "option_chain")).hint("rebalance", "snapshot_date").write.mode(
        "overwrite").partitionBy("snapshot_date").parquet(f"{out_dir}/market/chain")


def start_request_valuation(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint_dir: str, n: int = 100, seed: int = 0,
                            max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Price each valid request as it arrives against the staged market data.

    Prices go to ``<out_dir>/prices`` and every request's outcome, with its
    status, to ``<out_dir>/outcomes``.  A row's draws are keyed by the seed
    and the row, so prices do not depend on how requests fall into batches.
    """
    parsed = intake.parse_request_rows(_request_stream(spark, source_dir, max_files))
    quotes_path = f"{out_dir}/market/quotes"
    chain_path = f"{out_dir}/market/chain"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            quotes = batch.sparkSession.read.parquet(quotes_path)
            current = batch.sparkSession.read.parquet(chain_path)
            validated = intake.validate_requests(batch)
            valid = intake.valid_requests(validated)
            spots = matching.spot_join(valid, quotes)
            matched = matching.match_expiries(valid, current)
            unmatched = matching.unmatched_requests(valid, spots, matched)
            outcomes = matching.request_intake(batch, validated, unmatched, matched)
            _write_batch(outcomes, f"{out_dir}/outcomes", batch_id)
            matches = matching.expiry_asof_join(matched, current)
            prices = chain_valuation(matching.matched_contracts(matches, spots), n, seed)
            _write_batch(prices, f"{out_dir}/prices", batch_id)
        finally:
            batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{checkpoint_dir}/request_valuation"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """All prices written by the valuation stream."""
    return spark.read.parquet(f"{out_dir}/prices").select(*CHAIN_VALUATION_COLUMNS)


def run_request_valuation(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str,
                          checkpoint_dir: str, n: int = 100, seed: int = 0,
                          max_files: int | None = None) -> DataFrame:
    """Stage market data, process every request file available now, return the prices."""
    stage_market_data(spark, data_dir, out_dir)
    _run(start_request_valuation(spark, source_dir, out_dir, checkpoint_dir, n, seed, max_files))
    return read_stream_prices(spark, out_dir)
