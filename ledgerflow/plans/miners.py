"""What miners earn, and the order of calls inside their blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import WEI, addr, utc_day, wei_product, wei_sum
from ledgerflow.operators.asof import as_of_join
from ledgerflow.operators.chain import canonical_blocks

def miner_reward_history(blocks: DataFrame, txs: DataFrame, receipts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Static rewards and exact tips per UTC day and miner, over canonical blocks only."""
    keys = ["_tx", "_block"]
    paid = receipts.select(
        addr("transaction_hash").alias("_tx"), addr("block_hash").alias("_block"), "effective_gas_price"
    ).dropDuplicates(keys)
    priced = (
        txs.select(addr("hash").alias("_tx"), addr("block_hash").alias("_block"), "gas_price", "receipt_gas_used")
        .dropDuplicates(keys).join(paid, keys, "left")
        .select("_block", F.coalesce("effective_gas_price", "gas_price").alias("price"), "receipt_gas_used")
    )
    earning = canonical_blocks(blocks).where("canonical").select(
        F.col("hash").alias("_block"), "timestamp", "number", addr("miner").alias("miner"), "base_fee_per_gas"
    )
    tip = wei_product(F.col("price") - F.col("base_fee_per_gas"), "receipt_gas_used")
    per_block = earning.join(priced, "_block", "left").groupBy("_block", "timestamp", "number", "miner").agg(
        wei_sum(F.when(tip > 0, tip).otherwise(F.lit(0).cast(WEI))).alias("tips")
    )
    rewards = schedule.select(F.col("from_number").alias("number"), F.col("reward_wei").cast(WEI).alias("reward"))
    per_day = as_of_join(per_block, rewards, "number", ["reward"]).groupBy(utc_day("timestamp").alias("day"), "miner").agg(
        F.count("*").alias("block_count"), wei_sum(F.coalesce("reward", F.lit(0).cast(WEI))).alias("static_reward_wei"),
        wei_sum("tips").alias("tip_wei"),
    )
    return per_day.withColumn("total_reward_wei", (F.col("static_reward_wei") + F.col("tip_wei")).cast(WEI))


def sandwich_candidates(txs: DataFrame) -> DataFrame:
    """Pairs of a sender's consecutive calls to a contract in one block with other senders' calls between them.

    Every group is a part of one block, so its size is bounded by the block's gas.
    """
    place = ["block_hash", "contract"]
    calls = (
        txs.where((F.col("receipt_status") == 1) & F.col("to_address").isNotNull() & (F.length("input") > 2))
        .select(addr("block_hash").alias("block_hash"), "block_number", addr("to_address").alias("contract"),
                addr("from_address").alias("attacker"), addr("hash").alias("front_tx"), "transaction_index")
        .dropDuplicates(["block_hash", "front_tx"])
    )
    order = ["transaction_index", "front_tx"]
    numbered = calls.withColumn("at", F.row_number().over(Window.partitionBy(*place).orderBy(*order)))
    own = Window.partitionBy(*place, "attacker").orderBy("at")
    pairs = (
        numbered.withColumn("back_tx", F.lead("front_tx").over(own))
        .withColumn("victim_count", (F.lead("at").over(own) - F.col("at") - 1).cast("long")).where("victim_count > 0")
    )
    ordered = F.sort_array(F.collect_list(F.struct("at", "attacker")))
    senders = numbered.groupBy(*place).agg(F.transform(ordered, lambda c: c["attacker"]).alias("senders"))
    between = F.slice("senders", F.col("at") + 1, F.col("victim_count").cast("int"))
    return pairs.join(senders, place).select(
        "block_hash", "block_number", "contract", "attacker", "front_tx", "back_tx", "victim_count",
        F.size(F.array_distinct(between)).cast("long").alias("victim_sender_count"),
    )
