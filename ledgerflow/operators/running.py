"""Running figures along an order, where one key may hold most of the rows.

Rows are partitioned by ranges of key and order, so a busy key spans several slices.
A window runs over each slice alone. What a key brings along from earlier slices is
one small row for each slice, since only its first key can have begun before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    latest: dict[str, Column] | None = None,
    xors: dict[str, Column] | None = None,
    last: str | None = None,
) -> DataFrame:
    """``df`` with figures over each row and those before it that have the same ``keys``, in ascending ``order``.

    ``sums``, ``maxima`` and ``xors`` map new names to what is combined, nulls left out;
    ``latest`` keeps the last value that isn't null. ``last`` names a column that
    is true at each key's final row. Null keys are a key, and nulls come first. Rows equal
    in keys and order come in any order, but each counts once. The sliced rows are written
    to the shared folder, so a task that runs again finds the same slices.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "running")
    df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)

    place = F.struct(*order)
    kinds = [
        (sums or {}, F.sum, F.sum, lambda new, old: F.coalesce(new + old, new, old)),
        (maxima or {}, F.max, F.max, F.greatest),
        (xors or {}, F.bit_xor, F.bit_xor, lambda new, old: F.coalesce(new.bitwiseXOR(old), new, old)),
        (latest or {}, lambda c: F.max_by(c, F.when(c.isNotNull(), place)), lambda c: F.last(c, ignorenulls=True), F.coalesce),
    ]
    figures = [(name, c, *rest) for columns, *rest in kinds for name, c in columns.items()]

    whole = F.struct(*keys)
    ends = sliced.groupBy("_slice").agg(F.array_distinct(F.array(F.min(whole), F.max(whole))).alias("ends"))
    ends = ends.select("_slice", F.explode("ends").alias("end"))
    # At most two rows for each slice, here and below.
    totals = sliced.withColumn("end", whole).join(F.broadcast(ends), ["_slice", "end"]).groupBy("_slice", "end").agg(
        F.count("*").alias("_n"), *(per_slice(c).alias(f"_{name}") for name, c, per_slice, _, _ in figures)
    )
    by_slice = Window.partitionBy("end").orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "_slice", F.col("end").alias("_end"), F.lead("_slice").over(by_slice).isNotNull().alias("_goes_on"),
        *(over(F.col(f"_{name}")).over(earlier).alias(f"_{name}") for name, _, _, over, _ in figures),
    )

    own_order = Window.partitionBy("_slice", *keys).orderBy(*order)
    until_now = own_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = sliced.select("*", *(over(c).over(until_now).alias(name) for name, c, _, over, _ in figures))
    if last:
        within = within.withColumn(last, F.lead(F.lit(1)).over(own_order).isNull())
    joined = within.withColumn("_end", whole).join(F.broadcast(carried), ["_slice", "_end"], "left")
    types = dict(within.dtypes)
    out = {name: both(F.col(name), F.col(f"_{name}")).cast(types[name]).alias(name) for name, _, _, _, both in figures}
    if last:
        out[last] = (F.col(last) & ~F.coalesce("_goes_on", F.lit(False))).alias(last)
    return joined.select(*df.columns, *out.values())
