"""Daily fee, value and failure metrics over the transactions table.

A fee is ``receipt_gas_used * gas_price`` wei, computed exactly in
DECIMAL(38,0); one ether is 10^18 wei. Failed and zero-value transactions
count, because they pay fees too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    WEI,
    WEI_PER_GWEI,
    count_if,
    ether_avg,
    fee_wei,
    int32_or_null,
    period,
    safe_ratio,
    utc_day,
    wei_sum,
    wei_sum_or_zero,
    wei_to_ether,
)
from ledgerflow.operators.ranks import nearest_rank
from ledgerflow.plans.common import unique_transactions


def fee_summary(df: DataFrame, key: str, key_expr) -> DataFrame:
    """tx_count, priced_count, total_fee_wei and avg_fee_ether per key (rows with a fee column)."""
    return (
        df.groupBy(key_expr.alias(key))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("fee").alias("priced_count"),
            wei_sum("fee").alias("total_fee_wei"),
        )
        .withColumn("avg_fee_ether", ether_avg("total_fee_wei", "priced_count"))
    )


def daily_avg_ether_cost(txs: DataFrame, grain: str = "day") -> DataFrame:
    """Average ether cost (fee) per transaction for each UTC day (or hour)."""
    rows = unique_transactions(txs).select("block_timestamp", fee_wei().alias("fee"))
    return fee_summary(rows, "period", period("block_timestamp", grain)).select(
        "period", "tx_count", "priced_count", "total_fee_wei", "avg_fee_ether"
    )


def narrow_profile_avg_ether_cost(txs: DataFrame) -> DataFrame:
    """The daily average under the 32-bit declared types, next to the exact one.

    Gas prices above 2,147,483,647 wei (about 2.15 gwei) are lost in the
    narrow profile, which is why the narrow dashboard reads far too low.
    """
    rows = unique_transactions(txs).select(
        "block_timestamp",
        fee_wei(int32_or_null("receipt_gas_used"), int32_or_null("gas_price")).alias("fee"),
        fee_wei().alias("wide_fee"),
    )
    return (
        rows.groupBy(period("block_timestamp").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("fee").alias("priced_count"),
            wei_sum("fee").alias("total_fee_wei"),
            F.count("wide_fee").alias("_wide_n"),
            wei_sum("wide_fee").alias("_wide_total"),
        )
        .select(
            "period", "tx_count", "priced_count", "total_fee_wei",
            ether_avg("total_fee_wei", "priced_count").alias("avg_fee_ether"),
            ether_avg("_wide_total", "_wide_n").alias("wide_avg_fee_ether"),
        )
    )


def priced_rows(txs: DataFrame) -> DataFrame:
    """(tx_hash, block_hash, day, fee) for transactions with a fee."""
    priced = txs.where(F.col("receipt_gas_used").isNotNull() & F.col("gas_price").isNotNull())
    return unique_transactions(priced).select(
        F.col("hash").alias("tx_hash"), "block_hash",
        utc_day("block_timestamp").alias("day"), fee_wei().alias("fee"),
    )


def daily_fee_percentiles(txs: DataFrame) -> DataFrame:
    """Exact nearest-rank fee percentiles per UTC day."""
    ranks = nearest_rank(
        priced_rows(txs), ["day"], "fee", {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max": 1.0}
    )
    return ranks.select(
        "day", F.col("n").alias("priced_count"),
        F.col("p50").cast(WEI).alias("p50_fee_wei"), F.col("p90").cast(WEI).alias("p90_fee_wei"),
        F.col("p99").cast(WEI).alias("p99_fee_wei"), F.col("max").cast(WEI).alias("max_fee_wei"),
    )


def approx_daily_fee_quantiles(txs: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate fee quantiles per day from mergeable KLL sketches.

    With ``k = 2000`` the rank error is about 0.2% of the day's count. Fees are
    sketched as doubles, which have room for any fee but round large ones; a second
    look at the day's fees finds the one that was rounded.
    """
    rows = priced_rows(txs).select("day", "fee", F.col("fee").cast("double").alias("rounded"))
    sketches = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("priced_count"), F.kll_sketch_agg_double("rounded", k).alias("_sketch")
    )
    names = {"q50_fee_wei": 0.5, "q90_fee_wei": 0.9, "q99_fee_wei": 0.99}
    found = sketches.select(
        "day", "priced_count", *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(f"_{n}") for n, q in names.items()]
    ).checkpoint()
    # One row for each day.
    return rows.join(F.broadcast(found), "day").groupBy("day", "priced_count").agg(
        *[F.min(F.when(F.col("rounded") == F.col(f"_{n}"), F.col("fee"))).cast(WEI).alias(n) for n in names]
    )


def fee_anomaly_flags(txs: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Transactions whose fee lies more than ``threshold`` median absolute deviations from the day's median."""
    rows = priced_rows(txs)
    med = nearest_rank(rows, ["day"], "fee", {"m": 0.5}).select("day", "m")
    dev = rows.join(F.broadcast(med), on="day").withColumn("dev", F.abs(F.col("fee") - F.col("m")).cast(WEI))
    mad = nearest_rank(dev, ["day"], "dev", {"mad": 0.5}).select("day", "mad")
    return (
        dev.join(F.broadcast(mad), on="day")
        .withColumn("score", F.when(F.col("mad") != 0, F.col("dev").cast("double") / F.col("mad").cast("double")))
        .where(F.col("score") > threshold)
        .select(
            "tx_hash", "block_hash", "day", F.col("fee").alias("fee_wei"),
            F.col("m").cast(WEI).alias("median_wei"), "score",
        )
    )


def daily_value_transferred(txs: DataFrame) -> DataFrame:
    """Ether moved per UTC day, in total and by successful transactions."""
    return (
        unique_transactions(txs)
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            count_if(F.col("value") > 0).alias("value_tx_count"),
            wei_sum_or_zero("value").alias("total_value_wei"),
            wei_sum_or_zero(F.when(F.col("receipt_status") == 1, F.col("value"))).alias("success_value_wei"),
        )
        .withColumn("total_value_ether", wei_to_ether("total_value_wei"))
    )


def daily_failure_rate(txs: DataFrame) -> DataFrame:
    """Share of failed transactions per UTC day and the gas they burned."""
    failed = F.col("receipt_status") == 0
    return (
        unique_transactions(txs)
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("receipt_status").alias("known_count"),
            count_if(failed).alias("failed_count"),
            F.coalesce(F.sum(F.when(failed, F.col("receipt_gas_used"))), F.lit(0)).cast("bigint").alias("failed_gas_used"),
        )
        .select(
            "day", "tx_count", "known_count", "failed_count",
            safe_ratio(F.col("failed_count"), F.col("known_count")).alias("failure_rate"),
            "failed_gas_used",
        )
    )


def gas_price_histogram(txs: DataFrame, cap_gwei: int = 500) -> DataFrame:
    """Transactions and gas per UTC day and one-gwei gas-price bucket (top bucket open-ended)."""
    bucket = F.least(F.floor(F.col("gas_price") / F.lit(WEI_PER_GWEI)), F.lit(cap_gwei)).cast("bigint")
    return (
        unique_transactions(txs.where(F.col("gas_price").isNotNull()))
        .groupBy(utc_day("block_timestamp").alias("day"), bucket.alias("bucket_gwei"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(F.sum("receipt_gas_used"), F.lit(0)).cast("bigint").alias("gas_used"),
        )
    )


def daily_gas_price_percentiles(txs: DataFrame) -> DataFrame:
    """Exact nearest-rank gas price percentiles per UTC day (wei per unit of gas)."""
    rows = unique_transactions(txs.where(F.col("gas_price").isNotNull())).select(
        utc_day("block_timestamp").alias("day"), "gas_price"
    )
    ranks = nearest_rank(rows, ["day"], "gas_price", {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99})
    return ranks.select(
        "day", F.col("n").alias("priced_count"),
        *[F.col(p).cast("bigint").alias(f"{p}_gas_price") for p in ("p10", "p50", "p90", "p99")],
    )
