"""Block-level metrics, chain structure and fee-market views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    WEI_PER_GWEI,
    addr,
    count_if,
    period,
    seconds_between,
    utc_day,
    wei_product,
    wei_sum_or_zero,
)
from ledgerflow.operators import chain
from ledgerflow.operators.ranks import nearest_rank
from ledgerflow.plans.common import blocks_by_lower_hash, unique_blocks, unique_transactions, with_block


def block_aggregates(blocks: DataFrame, key: str, key_expr) -> DataFrame:
    """Block metrics per key over distinct blocks (the inputs of the daily metrics)."""
    both = F.col("gas_used").isNotNull() & F.col("gas_limit").isNotNull()
    return blocks.groupBy(key_expr.alias(key)).agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum("transaction_count").cast("bigint").alias("tx_count"),
        F.avg("size").alias("avg_size"),
        F.sum(F.when(both, F.col("gas_used"))).alias("_used"),
        F.sum(F.when(both, F.col("gas_limit"))).alias("_limit"),
        (F.avg("base_fee_per_gas") / F.lit(WEI_PER_GWEI)).alias("avg_base_fee_gwei"),
        F.max("difficulty").alias("max_difficulty"),
        F.count_distinct(addr("miner")).alias("miner_count"),
    ).withColumn(
        "gas_utilization", F.when(F.col("_limit") != 0, F.col("_used") / F.col("_limit"))
    )


METRIC_COLUMNS = [
    "period", "block_count", "tx_count", "avg_size", "gas_utilization",
    "avg_base_fee_gwei", "max_difficulty", "miner_count",
]


def daily_block_metrics(blocks: DataFrame, grain: str = "day") -> DataFrame:
    """Block and transaction counts, size, gas utilisation, base fee, difficulty and miners per period."""
    return block_aggregates(unique_blocks(blocks), "period", period("timestamp", grain)).select(*METRIC_COLUMNS)


def block_interval_stats(blocks: DataFrame, slow_factor: float = 3.0, slow_seconds: float | None = None) -> DataFrame:
    """Seconds between each block and its parent, summarised per UTC day of the child."""
    b = blocks_by_lower_hash(blocks)
    parents = b.select(F.col("hash").alias("parent_hash"), F.col("timestamp").alias("parent_ts"))
    intervals = b.join(parents, on="parent_hash").select(
        utc_day("timestamp").alias("day"), seconds_between("parent_ts", "timestamp").alias("interval_s")
    )
    stats = intervals.groupBy("day").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.avg("interval_s").alias("mean_interval_s"),
        F.max("interval_s").alias("max_interval_s"),
    )
    if slow_seconds is None:
        med = nearest_rank(intervals, ["day"], "interval_s", {"median": 0.5}).select("day", "median")
        limit = F.col("median") * F.lit(slow_factor)
    else:
        med = stats.select("day", F.lit(None).alias("median"))
        limit = F.lit(slow_seconds)
    # One row for each day.
    slow = intervals.join(F.broadcast(med), on="day").groupBy("day").agg(count_if(F.col("interval_s") > limit).alias("slow_count"))
    return stats.join(slow, on="day").select("day", "block_count", "mean_interval_s", "max_interval_s", "slow_count")


def miner_daily_share(blocks: DataFrame) -> DataFrame:
    """Share of each day's blocks produced by each miner, with a dense rank."""
    per = (
        blocks_by_lower_hash(blocks).where(F.col("miner").isNotNull())
        .groupBy(utc_day("timestamp").alias("day"), addr("miner").alias("miner"))
        .agg(F.count(F.lit(1)).alias("block_count"))
    )
    # One row per (day, miner): the day window holds miners, not blocks.
    day = Window.partitionBy("day")
    return per.select(
        "day", "miner", "block_count",
        (F.col("block_count") / F.sum("block_count").over(day)).alias("share"),
        F.dense_rank().over(day.orderBy(F.col("block_count").desc())).alias("rank"),
    )


def empty_block_report(blocks: DataFrame) -> DataFrame:
    """Blocks without transactions per miner and UTC day."""
    return (
        unique_blocks(blocks)
        .groupBy(utc_day("timestamp").alias("day"), addr("miner").alias("miner"))
        .agg(F.count(F.lit(1)).alias("block_count"), count_if(F.col("transaction_count") == 0).alias("empty_count"))
        .withColumn("empty_share", F.col("empty_count") / F.col("block_count"))
    )


def height_gap_report(blocks: DataFrame, max_gap: int = 1000, bucket_size: int = 100_000) -> DataFrame:
    """Ranges of missing heights between consecutive exported heights (jumps over ``max_gap`` split runs).

    Heights are ordered within fixed height buckets; the successor of a
    bucket's last height is the first height of the next non-empty bucket,
    taken from a table with one row per bucket.
    """
    heights = blocks.select("number").where(F.col("number").isNotNull()).distinct().withColumn(
        "bucket", F.floor(F.col("number") / bucket_size)
    )
    firsts = heights.groupBy("bucket").agg(F.min("number").alias("first"))
    next_first = firsts.select(
        "bucket", F.lead("first").over(Window.orderBy("bucket")).alias("next_bucket_first")
    )
    in_bucket = Window.partitionBy("bucket").orderBy("number")
    pairs = (
        heights.withColumn("nxt", F.lead("number").over(in_bucket))
        .join(next_first, on="bucket")
        .select(F.col("number").alias("a"), F.coalesce("nxt", "next_bucket_first").alias("b"))
        .where(F.col("b").isNotNull())
    )
    gap = F.col("b") - F.col("a")
    return pairs.where((gap > 1) & (gap <= max_gap)).select(
        (F.col("a") + 1).alias("first_missing"), (F.col("b") - 1).alias("last_missing"),
        (gap - 1).alias("missing_count"),
    )


def reorg_heights(blocks: DataFrame) -> DataFrame:
    """Heights holding more than one block, with the canonical block and the losers."""
    b = blocks_by_lower_hash(blocks).select("hash", "number", "parent_hash")
    multi = b.groupBy("number").agg(F.count(F.lit(1)).alias("block_count")).where(F.col("block_count") >= 2)
    candidates = b.join(multi, on="number", how="left_semi")
    children = b.select((F.col("number") - 1).alias("number"), F.col("parent_hash").alias("hash")).distinct()
    flagged = candidates.join(children.withColumn("has_child", F.lit(True)), on=["number", "hash"], how="left")
    per = flagged.groupBy("number").agg(
        F.count(F.lit(1)).alias("block_count"),
        count_if(F.col("has_child")).alias("_n_canon"),
        F.max(F.when(F.col("has_child"), F.col("hash"))).alias("_canon"),
        F.sort_array(F.collect_list("hash")).alias("_all"),
    )
    canon = F.when(F.col("_n_canon") == 1, F.col("_canon"))
    return per.select(
        "number", "block_count", canon.alias("canonical_hash"),
        F.when(canon.isNull(), F.col("_all")).otherwise(F.array_remove("_all", F.col("_canon"))).alias("loser_hashes"),
    )


def canonical_chain(blocks: DataFrame) -> DataFrame:
    """Every block (lower-cased hash) labelled canonical, with its depth below its run's tip."""
    return chain.canonical_blocks(blocks).select("hash", "number", "canonical", "depth")


def base_fee_moving_average(blocks: DataFrame, window: int = 100, labelled: DataFrame | None = None) -> DataFrame:
    """Mean base fee over each canonical block and the ``window - 1`` heights below it.

    Each block is also copied into the next height bucket, so a bucket of
    ``window`` heights plus its predecessor's copies holds every window that
    ends in it; no global ordering is needed.
    """
    canon = (labelled if labelled is not None else chain.canonical_blocks(blocks)).where("canonical").select(
        "hash", "number", "base_fee_per_gas", "gas_used", "gas_limit"
    )
    bucket = F.floor(F.col("number") / window)
    own = canon.withColumn("bucket", bucket).withColumn("own", F.lit(True))
    spill = canon.withColumn("bucket", bucket + 1).withColumn("own", F.lit(False))
    w = Window.partitionBy("bucket").orderBy("number").rangeBetween(-(window - 1), 0)
    return (
        own.unionByName(spill)
        .select(
            "hash", "number", "own",
            (F.avg("base_fee_per_gas").over(w) / F.lit(WEI_PER_GWEI)).alias("ma100_base_fee_gwei"),
            F.count(F.lit(1)).over(w).alias("window_blocks"),
            (F.col("gas_used") * 2 > F.col("gas_limit")).alias("above_target"),
        )
        .where("own")
        .select("hash", "number", "ma100_base_fee_gwei", "window_blocks", "above_target")
    )


def miner_tip_revenue(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Priority tips earned and base fee burned per miner and UTC day."""
    joined = with_block(unique_transactions(txs), blocks).where(
        F.col("gas_price").isNotNull() & F.col("receipt_gas_used").isNotNull() & F.col("b_base_fee_per_gas").isNotNull()
    )
    tip = wei_product(F.greatest(F.col("gas_price") - F.col("b_base_fee_per_gas"), F.lit(0)), "receipt_gas_used")
    burned = wei_product("b_base_fee_per_gas", "receipt_gas_used")
    return joined.groupBy(utc_day("b_timestamp").alias("day"), addr("b_miner").alias("miner")).agg(
        wei_sum_or_zero(tip).alias("tip_wei"),
        wei_sum_or_zero(burned).alias("burned_wei"),
        F.count(F.lit(1)).alias("tx_count"),
    )


def tip_by_block_position(txs: DataFrame, blocks: DataFrame, bucket_width: int = 10, max_bucket: int = 20) -> DataFrame:
    """Average priority tip by position-in-block bucket."""
    joined = with_block(unique_transactions(txs), blocks).where(
        F.col("gas_price").isNotNull() & F.col("b_base_fee_per_gas").isNotNull()
    )
    tip = (F.col("gas_price") - F.col("b_base_fee_per_gas")) / F.lit(WEI_PER_GWEI)
    bucket = F.least(F.floor(F.col("transaction_index") / bucket_width), F.lit(max_bucket)).cast("bigint")
    return joined.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg(tip).alias("avg_tip_gwei"),
        count_if(F.col("gas_price") < F.col("b_base_fee_per_gas")).alias("negative_tip_count"),
    )


def underpriced_transactions(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions priced below their block's base fee."""
    joined = with_block(unique_transactions(txs), blocks)
    return joined.where(F.col("gas_price") < F.col("b_base_fee_per_gas")).select(
        F.col("hash").alias("tx_hash"), "block_hash", "gas_price",
        F.col("b_base_fee_per_gas").alias("base_fee_per_gas"),
        (F.col("b_base_fee_per_gas") - F.col("gas_price")).alias("shortfall_wei"),
    )


def history_miner_totals(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Per miner over the whole history: blocks, included transactions, value and fees.

    Transactions are summed per block before the join, so the join sees one
    row per block on each side.
    """
    per_block = (
        unique_transactions(txs)
        .groupBy(addr("block_hash").alias("_bh"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            wei_sum_or_zero("value").alias("v"),
            wei_sum_or_zero(wei_product("receipt_gas_used", "gas_price")).alias("f"),
        )
    )
    b = unique_blocks(blocks).select(addr("hash").alias("_bh"), addr("miner").alias("miner"))
    return (
        b.join(per_block, on="_bh", how="left")
        .groupBy("miner")
        .agg(
            F.count(F.lit(1)).alias("block_count"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tx_count"),
            wei_sum_or_zero("v").alias("total_value_wei"),
            wei_sum_or_zero("f").alias("total_fee_wei"),
        )
    )


def daily_miner_concentration(blocks: DataFrame) -> DataFrame:
    """How concentrated block production is per UTC day.

    hhi is the Herfindahl index of miners' block shares (1 = one miner), and
    nakamoto the fewest miners that together produced more than half the
    day's blocks (largest first).
    """
    per = (
        blocks_by_lower_hash(blocks).where(F.col("miner").isNotNull())
        .groupBy(utc_day("timestamp").alias("day"), addr("miner").alias("miner"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per (day, miner): the day window holds miners, not blocks.
    day = Window.partitionBy("day")
    ranked = day.orderBy(F.col("n").desc(), F.col("miner").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = per.select(
        "day", "miner", "n",
        F.sum("n").over(day).alias("total"),
        F.sum("n").over(ranked).alias("cum"),
    )
    return shares.groupBy("day").agg(
        F.max("total").alias("block_count"),
        F.count(F.lit(1)).alias("miner_count"),
        (F.max("n") / F.max("total")).alias("top_miner_share"),
        F.sum((F.col("n") / F.col("total")) * (F.col("n") / F.col("total"))).alias("hhi"),
        (count_if(F.col("cum") * 2 <= F.col("total")) + 1).alias("nakamoto"),
    )


def hourly_gas_market(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC hour of block time: block fullness, base fee, and the tips paid on top of it."""
    b = blocks_by_lower_hash(blocks)
    hour = F.date_trunc("hour", "timestamp")
    block_side = block_aggregates(b, "hour", hour).select(
        "hour", "block_count", "gas_utilization", "avg_base_fee_gwei"
    )
    joined = with_block(unique_transactions(txs), blocks).where(
        F.col("gas_price").isNotNull() & F.col("b_base_fee_per_gas").isNotNull()
    )
    tx_side = joined.groupBy(F.date_trunc("hour", "b_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("priced_tx_count"),
        F.avg((F.col("gas_price") - F.col("b_base_fee_per_gas")) / F.lit(WEI_PER_GWEI)).alias("avg_tip_gwei"),
    )
    return block_side.join(tx_side, on="hour", how="left").select(
        "hour", "block_count", "gas_utilization", "avg_base_fee_gwei",
        F.coalesce("priced_tx_count", F.lit(0)).cast("bigint").alias("priced_tx_count"), "avg_tip_gwei",
    )


def block_fullness_histogram(blocks: DataFrame, width_pct: int = 5) -> DataFrame:
    """Blocks per UTC day and fullness bucket (gas_used / gas_limit in ``width_pct`` steps)."""
    b = unique_blocks(blocks).where(
        F.col("gas_used").isNotNull() & F.col("gas_limit").isNotNull() & (F.col("gas_limit") > 0)
    )
    bucket = F.least(F.floor(F.col("gas_used") * 100 / F.col("gas_limit") / width_pct) * width_pct, F.lit(100))
    return b.groupBy(utc_day("timestamp").alias("day"), bucket.cast("bigint").alias("fullness_pct")).agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum("transaction_count").cast("bigint").alias("tx_count"),
    )
