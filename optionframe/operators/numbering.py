"""Numbering rows within groups without putting a group into one task.

A ``row_number`` window sorts each group in a single task.  Here the rows are
range-partitioned on (group, order), so a hot group spans many partitions;
each partition numbers its part of the group locally, a small table of
per-partition counts gives every part its offset, and the sum is the
position in the group.  The parts are stored before they are counted, so both
readings see the same ranges even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: list[str], order: list[str], out: str,
                start: int = 0) -> DataFrame:
    """Add ``out``: the 0-based (or ``start``-based) position of each row in
    its group, ordered by ``order``."""
    keys = [*group, *order]
    ranged = df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order))
    counts = (ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.coalesce(
                  F.sum("_n").over(Window.partitionBy(*group).orderBy("_part")
                                   .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0).cast("long")))
              .drop("_n"))
    return (ranged.withColumn("_local", local)
            .join(counts, ["_part", *group], "inner")
            .withColumn(out, (F.col("_offset") + F.col("_local") - 1 + start).cast("long"))
            .drop("_part", "_local", "_offset"))
