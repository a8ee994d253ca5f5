"""Joins with a table of one row per key that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than this part of all rows, so fewer keys than that are.
FREQUENT_PART = 1000


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and their number of rows in the column ``size``.

    Frequent keys are joined by broadcast, so their rows stay where they are; all
    others are shuffled. Both inputs are read more than once and should be stored. Null keys match nothing.
    """
    total = table.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    is_frequent = F.col(size) * FREQUENT_PART > total
    frequent = F.broadcast(table.where(is_frequent))
    rare = rows.join(frequent.select(*keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(rare.join(table.where(~is_frequent), keys))
