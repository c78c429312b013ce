"""Tables written between the passes of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from optionframe.config import fresh_dir


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder of the shared checkpoint folder and read it from there.

    Unlike after `checkpoint()`, the planner starts afresh: in a loop of self-joins it would
    otherwise carry along what it knows of every earlier pass, twice as much each time.
    """
    path = fresh_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
