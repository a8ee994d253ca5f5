"""As-of joins: each row with the last row of another table at or before its own place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import running


def as_of_join(left: DataFrame, right: DataFrame, at: str, values: list[str], by: list[str] | None = None) -> DataFrame:
    """``left`` with the ``values`` of the latest ``right`` row whose ``at`` isn't above its own; null if there is none.

    Both tables have the column ``at``, and those ``by`` which rows belong together (all rows, without
    them). They are merged in that order over as many tasks as they need, and the last value is carried from one to
    the next, so neither table has to be small. Of ``right`` rows at one place the one with the greatest values counts.
    Null places come before all others.
    """
    by = by or []
    row, value = F.struct(*(F.col(f"`{c}`") for c in left.columns)), F.struct(*values)
    group = [F.lit(0).alias("_ledger"), *by]
    rows = left.select(*group, F.col(at).alias("_at"), F.lit(1).alias("_side"), row.alias("_row")).unionByName(
        right.select(*group, F.col(at).alias("_at"), F.lit(0).alias("_side"), value.alias("_value")), allowMissingColumns=True
    )
    merged = running(rows, ["_ledger", *by], ["_at", "_side", "_value"], latest={"_latest": F.col("_value")})
    return merged.where("_side = 1").select("_row.*", "_latest.*")
