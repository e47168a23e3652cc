"""Joins of rows to their groups when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, most: int = 1000) -> DataFrame:
    """``rows`` joined to ``groups`` on ``keys``; rows without a group are dropped.

    ``size`` is the column with the number of rows of each group. A group with
    more than 1 / ``most`` of all rows is sent to the rows, which stay where they
    are: there are fewer than ``most`` such groups, whatever the size of the
    tables. The rows of all other groups are shuffled to them.
    """
    groups = cut_lineage(groups)
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) * most > total)
    small = groups.where(F.col(size) * most <= total)
    few = F.broadcast(large)
    spread = rows.join(few, keys)
    return spread.unionByName(rows.join(few, keys, "left_anti").join(small, keys))
