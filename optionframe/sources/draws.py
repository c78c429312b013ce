"""The shared stream of normal draws as a table.

Draw ``draw_id`` (1-based) of seed ``seed`` is the same number the valuation
kernel uses for every row that shares draws, so the table can be inspected,
joined or summarised with Spark.  Ids are generated on the executors by
``spark.range``; nothing is built on the driver, whatever n is.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from optionframe.functions import kernel

cloudpickle.register_pickle_by_value(kernel)


def draw_table(spark: SparkSession, n: int, seed: int = 0,
               partitions: int | None = None) -> DataFrame:
    """One row per draw id 1..n: ``draw_id long, z double``."""
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "draw_id")
    body = functools.partial(kernel.draw_rows, seed=seed)
    return ids.mapInPandas(body, "draw_id long, z double")
