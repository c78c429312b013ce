"""Joins of rows to their groups that stay spread out when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with at least this share of all rows is sent to the rows instead.
SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """Add to each row the columns of its group; rows without a group are left out.

    `groups` has one row per key, and `size` counts at least the rows of the group.
    Groups that hold a thousandth of the total or more are broadcast: there can't be more
    than a thousand of them.  The others meet their rows in a shuffle.  Both
    tables are read twice, so they should be stored ones.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    hot = groups.where(F.col(size) * SHARE >= total)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(groups, key))
