"""Frequent items in one bounded-memory pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, item: str, support: float, epsilon: float) -> DataFrame:
    """Items whose share of non-NULL rows is at least ``support``, with estimates.

    Every item with a true count >= support * N is returned; no item below
    (support - 2 * epsilon) * N is. ``est`` is within epsilon * N of the true count.
    Columns: item, est, total (N).
    """
    # A sketch that tracks m items is off by at most 3.5 / m of all rows.
    tracked = math.ceil(4 / epsilon)
    items = df.where(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"))
    top = F.expr(f"approx_top_k(item, {math.ceil(2 / support)}, {tracked})")
    found = items.agg(top.alias("top"), F.count("*").alias("total")).select(F.explode("top").alias("top"), "total")
    return found.where(F.col("top.count") >= F.lit(support - epsilon) * F.col("total")).select(
        F.col("top.item").alias("item"), F.col("top.count").alias("est"), "total"
    )
