"""Contract events: token transfers, holdings of tokens, and what each contract emits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import WEI, addr
from ledgerflow.operators.chain import canonical_blocks

# Signature of Transfer(address,address,uint256).
TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
ZERO_ADDRESS = "0x" + "0" * 40
ADDRESS_WORD = r"^0x0{24}[0-9a-f]{40}\z"
WORD = r"^0x[0-9a-f]{64}\z"
# Amounts from here on do not fit into 38 decimal digits.
TOO_LARGE = f"{10**38:064x}"


def unique_events(logs: DataFrame) -> DataFrame:
    """One row per (block_hash, log_index): such rows are copies."""
    return logs.withColumn("_block", addr("block_hash")).dropDuplicates(["_block", "log_index"]).drop("_block")


def _amount(digits: Column) -> Column:
    """The number that the last 32 of 64 hex digits state, from two halves of 64 bits."""
    high, low = (F.conv(F.substring(digits, at, 16), 16, 10).cast("decimal(20,0)") for at in (33, 49))
    return (high * F.lit(str(2**64)).cast("decimal(20,0)") + low).cast(WEI)


def decode_transfers(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transfer events as (typed transfers, unchanged events that break the standard)."""
    topic = [addr(F.get("topics", F.lit(i))) for i in range(4)]
    data, count = addr("data"), F.size("topics")
    digits = F.substring(data, 3, 64)
    between_addresses = topic[1].rlike(ADDRESS_WORD) & topic[2].rlike(ADDRESS_WORD)
    fungible = between_addresses & (count == 3) & data.rlike(WORD) & (digits < TOO_LARGE)
    unique = between_addresses & (count == 4) & topic[3].rlike(WORD) & (data == "0x")
    kind = F.when(fungible, "fungible").when(unique, "unique")
    events = unique_events(logs.where(topic[0] == TRANSFER))
    transfers = events.withColumn("kind", kind).where("kind is not null").select(
        addr("block_hash").alias("block_hash"), "log_index", addr("transaction_hash").alias("tx_hash"), "block_timestamp",
        addr("address").alias("token"), "kind",
        F.concat(F.lit("0x"), F.right(topic[1], F.lit(40))).alias("from_address"),
        F.concat(F.lit("0x"), F.right(topic[2], F.lit(40))).alias("to_address"),
        F.when(F.col("kind") == "unique", F.lit(1).cast(WEI)).otherwise(_amount(F.when(fungible, digits))).alias("amount"),
        F.when(F.col("kind") == "unique", topic[3]).alias("token_id"),
    )
    return transfers, events.where(kind.isNull())


def token_holder_balances(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Received, sent and held amounts per fungible token and address, without blocks that lost a reorganization."""
    lost = canonical_blocks(blocks).where(~F.col("canonical")).select(F.col("hash").alias("block_hash"))
    transfers = decode_transfers(logs)[0].where(F.col("kind") == "fungible").join(lost, "block_hash", "left_anti")
    nothing = F.lit(0).cast(WEI)
    to_itself = F.col("from_address") == F.col("to_address")
    sides = F.array(
        F.struct(F.col("to_address").alias("holder"), F.col("amount").alias("received"), nothing.alias("sent"), F.lit(1).alias("n")),
        F.struct(F.col("from_address").alias("holder"), nothing.alias("received"), F.col("amount").alias("sent"),
                 F.when(to_itself, 0).otherwise(1).alias("n")),
    )
    sums = (
        transfers.select("token", "block_timestamp", F.inline(sides)).where(F.col("holder") != ZERO_ADDRESS)
        .groupBy("token", "holder")
        .agg(F.try_sum("received").alias("received"), F.try_sum("sent").alias("sent"), F.sum("n").alias("transfer_count"),
             F.max("block_timestamp").alias("last_transfer_at"))
    )
    return sums.select(
        "token", "holder", F.col("received").cast(WEI), F.col("sent").cast(WEI),
        (F.col("received") - F.col("sent")).cast(WEI).alias("balance"), "transfer_count", "last_transfer_at",
    )


def contract_event_usage(logs: DataFrame, txs: DataFrame) -> DataFrame:
    """Events, transactions and callers per contract and event signature.

    Events are summed per transaction first, so distinct counts need no sets.
    """
    group = ["contract", "signature"]
    per_tx = (
        unique_events(logs.select("block_hash", "log_index", "address", "topics", "transaction_hash", "block_timestamp"))
        .groupBy(addr("address").alias("contract"), addr(F.get("topics", F.lit(0))).alias("signature"),
                 addr("transaction_hash").alias("tx_hash"))
        .agg(F.count("*").alias("events"), F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"))
    )
    usage = per_tx.groupBy(*group).agg(
        F.sum("events").alias("event_count"), F.count("*").alias("tx_count"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    )
    senders = txs.select(addr("hash").alias("tx_hash"), addr("from_address").alias("sender")).distinct()
    callers = (
        per_tx.select(*group, "tx_hash").join(senders, "tx_hash").select(*group, "sender").distinct()
        .groupBy(F.col("contract").alias("c"), F.col("signature").alias("s")).agg(F.count("sender").alias("callers"))
    )
    same = (F.col("contract") == F.col("c")) & F.col("signature").eqNullSafe(F.col("s"))
    return usage.join(callers, same, "left").select(
        *group, "event_count", "tx_count", F.coalesce("callers", F.lit(0)).alias("caller_count"), "first_seen", "last_seen"
    )
