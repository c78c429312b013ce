"""Mix sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled order, over and over.  A
document's virtual finish time is the number of words its source has offered
by its end, divided by the source's target.  All offers are ranged by finish
time and the mix takes them until the budget is used up, so every source gets
its share at the same pace.  The work is sums and joins of DataFrames: running
totals are kept over a fixed number of bins, so no source has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
#: Running totals are summed by bin first and within a bin last.
BINS = 4096


def words_in(text: Column) -> Column:
    """Number of words, separated by space or tab to carriage return; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """Words to take from each source (source, source_size): adds `target`.

    Sources by code point, null last, weigh 3, 1, 2 and so on, and share `share`
    times all words by weight.  No source gives more than `most` times its
    words; what is over is shared among the others.  One row per source, so the
    table is small.
    """
    everything = Window.partitionBy(F.lit(0))
    weighted = sources.withColumn("place", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    by_fill = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    return (weighted.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
            .withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target")))


def mix_sources(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Reads `doc_id`, `text` and `source`; other columns are ignored.  Returns one row
    per input row: doc_id, source, size (words), source_size, target (words wanted from
    its source), copies (0 to `most`) and taken (size * copies).  Documents are taken
    whole, so a source may miss its target by one document.  A document without
    words costs nothing and is taken once.  Repeated rows are documents of their
    own.  The order depends on `seed`, doc_id and size alone, so reruns agree.
    """
    sized = docs.select("doc_id", "source", words_in(F.col("text")).alias("size")).withColumn(
        "turn", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("bin", F.shiftrightunsigned("turn", 52)).checkpoint()
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("offered", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, most).checkpoint()
    offers = bins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("of"), F.col("bin").alias("in"), "offered", "source_size", "target")

    within = Window.partitionBy("source", "bin").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (sized.withColumn("within", F.sum("size").over(within))
              .join(offers, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in")))
              .select("doc_id", "source", "size", "source_size", "target",
                      F.when(F.col("size") > 0, F.transform(
                          F.sequence(F.lit(0), F.lit(most - 1)),
                          lambda n: (n * F.col("source_size") + F.col("offered") + F.col("within")) / F.col("target")))
                      .alias("finish")).checkpoint())
    last = _last_finish(queued.select("size", F.explode("finish").alias("finish")),
                        sized.agg((F.sum("size") * share).alias("budget")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.size(F.filter("finish", lambda f: f <= F.col("last"))))
    return (queued.crossJoin(F.broadcast(last)).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as it is taken.

    Rows that agree in doc_id, source and size are taken equally often, as the
    least of them is.
    """
    taken = (mix_sources(docs, share, most, seed).where("copies > 0")
             .groupBy(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "size"))).agg(F.min("copies").alias("_copies")))
    sized = docs.withColumn("_words", words_in(F.col("text")))
    return (sized.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("_words") == F.col("_size")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def _last_finish(offers: DataFrame, budget: DataFrame) -> DataFrame:
    """One row: the finish time of the last offer that the budget covers, in order of finish time."""
    ranged = offers.withColumn("bin", F.least(F.floor(F.col("finish") * (BINS // 2)), F.lit(BINS - 1)))
    totals = ranged.groupBy("bin").agg(F.sum("size").alias("bin_size"))
    order = Window.partitionBy(F.lit(0)).orderBy("bin")
    running = totals.withColumn("up_to", F.sum("bin_size").over(order)).crossJoin(F.broadcast(budget))
    cut = running.agg(F.min(F.when(F.col("up_to") > F.col("budget"), F.struct("bin", (F.col("budget") - F.col("up_to") + F.col("bin_size")).alias("rest")))).alias("c"))
    cut = cut.select(F.coalesce("c.bin", F.lit(BINS)).alias("cut"), F.coalesce("c.rest", F.lit(0)).alias("rest"))
    inside = (ranged.join(F.broadcast(cut), F.col("bin") == F.col("cut"))
              .withColumn("up_to", F.sum("size").over(Window.partitionBy("bin").orderBy("finish", "size")))
              .where("up_to <= rest").agg(F.max("finish").alias("inside")))
    return cut.crossJoin(inside).select(F.coalesce("inside", F.col("cut") / (BINS // 2) - 1e-12).alias("last"))
