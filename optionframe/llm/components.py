"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task handles.  Each pass shuffles several times, and few links dealt over many tasks leave mostly tiny files.
LINKS_A_TASK = 1 << 18


def component_labels(links: DataFrame) -> DataFrame:
    """Label each node of `links` (a, b: long) with the smallest node it reaches.

    Returns (node, component) for every node with a link to another node; an
    empty table gives an empty table.  Repeated and reversed links and loops
    are harmless.  Each pass hangs a node's neighbours below its smallest
    neighbour, first the larger ones and then the smaller ones, until nothing
    moves; the number of passes grows with the logarithm of the longest path.
    The state after a pass is checkpointed, so a lost executor costs one pass.
    """
    state = _down(links.select("a", "b")).checkpoint()
    before = _digest(state)
    while True:
        tasks = 1 + before[0] // LINKS_A_TASK
        state = _hang_smaller(_hang_larger(state, tasks), tasks).checkpoint()
        after = _digest(state)
        if after == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(links: DataFrame, tasks: int) -> DataFrame:
    links = links.coalesce(tasks)
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks).distinct()


def _hang_smaller(links: DataFrame, tasks: int) -> DataFrame:
    links = links.coalesce(tasks)
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).coalesce(tasks).distinct().coalesce(tasks)
