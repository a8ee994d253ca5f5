"""One small summary for each UTC day, from which questions about any span of days are answered without the transactions.

A day's summary holds exact counts, a HyperLogLog sketch of its active addresses, and the fees at
evenly spaced ranks. Put together, the fees of several days still tell every quantile within
about ``2 / FEE_STEPS`` of all ranks, because each stands for as many fees as lie between it and the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import WEI, addr, fee_wei, utc_day
from ledgerflow.operators.lookup import lookup
from ledgerflow.operators.running import running
from ledgerflow.plans.common import unique_transactions
from ledgerflow.session import scratch_path
from ledgerflow.sinks.serving import ServingTable

FEE_STEPS = 500
SKETCH_SIZE = 14  # 2^14 registers: a standard error of about 0.8%
SUMMARY = f"tx_count long, priced_count long, addresses binary, fees array<struct<fee: {WEI}, stands_for: long>>, day date"


def summarize_days(txs: DataFrame) -> DataFrame:
    """The summary of every UTC day in ``txs``, one row each; repeated rows change nothing."""
    spark = txs.sparkSession
    path = scratch_path(spark, "fee-ranks")
    rows = unique_transactions(txs).select(utc_day("block_timestamp").alias("day"), "from_address", "to_address", fee_wei().alias("fee"))
    by_day = rows.withColumn("address", F.explode(F.array(addr("from_address"), addr("to_address")))).groupBy("day").agg(
        (F.count("*") / 2).cast("long").alias("tx_count"), F.hll_sketch_agg("address", SKETCH_SIZE).alias("addresses")
    )
    running(rows.where("fee is not null").select("day", "fee"), ["day"], ["fee"], {"rank": F.lit(1).cast("long")}).write.parquet(path)
    ranked = spark.read.parquet(path)
    priced = ranked.groupBy("day").agg(F.count("*").alias("priced_count"))

    def step(rank: str) -> Column:
        return F.floor(F.expr(f"({rank}) * {FEE_STEPS} / priced_count"))

    # The last fee of each step, and at most one for each fee where there are few.
    chosen = lookup(ranked, priced, ["day"], "priced_count").where(step("rank") > step("rank - 1"))
    before = F.coalesce(F.lag("rank").over(Window.partitionBy("day").orderBy("rank")), F.lit(0))
    fees = chosen.withColumn("stands_for", F.col("rank") - before).groupBy("day", "priced_count").agg(
        F.sort_array(F.collect_list(F.struct("fee", "stands_for"))).alias("fees")
    )
    summary = by_day.join(fees, "day", "left").withColumn("priced_count", F.coalesce("priced_count", F.lit(0).cast("long")))
    return summary.select("tx_count", "priced_count", "addresses", "fees", "day")


def update_summaries(store: ServingTable, txs: DataFrame, changed: DataFrame | None = None) -> None:
    """Write the summaries of the days in ``changed`` (rows that arrived since; all days without it) and leave others as they are.

    ``txs`` holds all transactions, those that arrived included. ``store`` is partitioned by ``day``.
    """
    if changed is not None:
        # One row for each day.
        days = changed.select(utc_day("block_timestamp").alias("_day")).distinct()
        txs = txs.join(F.broadcast(days), utc_day("block_timestamp") == F.col("_day"), "left_semi")
    store.overwrite_partitions(summarize_days(txs))


def activity_over_days(spark: SparkSession, store: ServingTable, days: int = 7) -> DataFrame:
    """For each stored day, the activity of the ``days`` calendar days that end with it, from the stored summaries alone."""
    stored = store.read(spark, SUMMARY)
    ends = stored.select(F.col("day").alias("end"))
    in_span = (F.col("day") <= F.col("end")) & (F.col("day") > F.date_sub("end", days))
    # A summary counts for the days from its own on, as far as they are stored.
    spans = stored.withColumn("end", F.explode(F.sequence("day", F.date_add("day", days - 1)))).join(ends, "end").where(in_span)
    counts = spans.groupBy("end").agg(
        F.sum("tx_count").alias("tx_count"), F.sum("priced_count").alias("priced_count"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("est_addresses"),
    )
    points = spans.select("end", F.inline("fees"))
    # At most FEE_STEPS rows for each day of a span.
    points = points.withColumn("rank", F.sum("stands_for").over(Window.partitionBy("end").orderBy("fee"))).join(counts, "end")
    quantiles = points.groupBy("end").agg(*(
        F.min(F.when(F.col("rank") >= F.ceil(F.col("priced_count") * q), F.col("fee"))).alias(name)
        for name, q in (("q50_fee_wei", 0.5), ("q90_fee_wei", 0.9))
    ))
    return counts.join(quantiles, "end", "left").select(
        F.col("end").alias("day"), "tx_count", "priced_count", "est_addresses", "q50_fee_wei", "q90_fee_wei"
    )
