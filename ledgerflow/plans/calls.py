"""Contract calls, creations and large transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import WEI_PER_ETHER, addr, count_if, utc_day, wei_to_ether
from ledgerflow.plans.common import unique_transactions


def method_selector_usage(txs: DataFrame) -> DataFrame:
    """Calls, distinct callers and targets, failures and gas per function selector."""
    rows = unique_transactions(txs.where(F.col("to_address").isNotNull() & (F.length("input") >= 10))).select(
        F.lower(F.substring("input", 1, 10)).alias("selector"),
        addr("from_address").alias("caller"), addr("to_address").alias("target"),
        "receipt_status", "receipt_gas_used",
    )
    per = rows.groupBy("selector").agg(
        F.count(F.lit(1)).alias("call_count"),
        count_if(F.col("receipt_status") == 0).alias("failed_count"),
        F.coalesce(F.sum("receipt_gas_used"), F.lit(0)).cast("bigint").alias("total_gas_used"),
    )
    # Distinct counts as two-step aggregates so a popular selector is combined map-side.
    callers = rows.select("selector", "caller").distinct().groupBy("selector").agg(F.count("caller").alias("caller_count"))
    targets = rows.select("selector", "target").distinct().groupBy("selector").agg(F.count("target").alias("target_count"))
    return per.join(callers, on="selector").join(targets, on="selector").select(
        "selector", "call_count", "caller_count", "target_count", "failed_count", "total_gas_used"
    )


def contract_creations(txs: DataFrame) -> DataFrame:
    """Every contract-creating transaction (no recipient) with its creator and code size."""
    return unique_transactions(txs.where(F.col("to_address").isNull())).select(
        F.col("hash").alias("tx_hash"), "block_hash", "block_number", "block_timestamp",
        addr("from_address").alias("creator"), addr("receipt_contract_address").alias("contract_address"),
        F.floor((F.length("input") - 2) / 2).cast("bigint").alias("code_bytes"),
        (F.col("receipt_status") == 1).alias("succeeded"),
    )


def contract_failure_leaders(txs: DataFrame, min_calls: int = 100, k: int = 50) -> DataFrame:
    """Contracts with the highest failure rates among those called at least ``min_calls`` times."""
    rows = unique_transactions(txs.where(
        F.col("to_address").isNotNull() & F.col("receipt_status").isNotNull() & (F.length("input") > 2)
    ))
    per = (
        rows.groupBy(addr("to_address").alias("to_address"))
        .agg(F.count(F.lit(1)).alias("calls"), count_if(F.col("receipt_status") == 0).alias("failed"))
        .where(F.col("calls") >= min_calls)
        .withColumn("failure_rate", F.col("failed") / F.col("calls"))
    )
    order = [F.col("failure_rate").desc(), F.col("calls").desc(), F.col("to_address").asc()]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "to_address", "calls", "failed", "failure_rate"
    )


def whale_transfers(txs: DataFrame, threshold_wei: int = 1000 * WEI_PER_ETHER) -> DataFrame:
    """Every transaction moving at least ``threshold_wei``."""
    return unique_transactions(txs.where(F.col("value") >= F.lit(str(int(threshold_wei))).cast("decimal(38,0)"))).select(
        F.col("hash").alias("tx_hash"), "block_hash", "block_timestamp",
        addr("from_address").alias("from_address"), addr("to_address").alias("to_address"),
        F.col("value").alias("value_wei"), wei_to_ether("value").alias("value_ether"),
        (F.col("receipt_status") == 1).alias("succeeded"),
    )


def daily_top_gas_consumers(txs: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` recipients whose transactions used the most gas, with their share."""
    per = (
        unique_transactions(txs.where(F.col("to_address").isNotNull()))
        .groupBy(utc_day("block_timestamp").alias("day"), addr("to_address").alias("to_address"))
        .agg(F.sum("receipt_gas_used").cast("bigint").alias("gas_used"))
    )
    day_total = per.groupBy("day").agg(F.sum("gas_used").alias("day_gas"))
    # rank <= k over a window lets Spark keep only k rows per day before the shuffle.
    by_day = Window.partitionBy("day").orderBy(F.col("gas_used").desc_nulls_last(), F.col("to_address").asc())
    top = per.withColumn("rank", F.row_number().over(by_day)).where(F.col("rank") <= k)
    return top.join(day_total, on="day").select(
        "day", "rank", "to_address", "gas_used", (F.col("gas_used") / F.col("day_gas")).alias("share")
    )


def cumulative_gas_check(txs: DataFrame) -> DataFrame:
    """Receipts whose cumulative gas is not the running sum of gas used within the block."""
    by_index = Window.partitionBy("block_hash").orderBy("transaction_index").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = unique_transactions(txs).select(
        "hash", "block_hash", "transaction_index", "receipt_cumulative_gas_used",
        F.sum(F.coalesce("receipt_gas_used", F.lit(0))).over(by_index).cast("bigint").alias("expected"),
    )
    return rows.where(
        F.col("receipt_cumulative_gas_used").isNull() | (F.col("receipt_cumulative_gas_used") != F.col("expected"))
    ).select(
        F.col("hash").alias("tx_hash"), "block_hash", "transaction_index",
        F.col("receipt_cumulative_gas_used").alias("stated"), "expected",
    )
