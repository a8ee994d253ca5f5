"""Where ether went: reach in time order, holding times and rings of addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import WEI, addr, wei_sum
from ledgerflow.operators.lookup import lookup
from ledgerflow.operators.running import running
from ledgerflow.session import scratch_path

ORDER = ["block_timestamp", "block_number", "transaction_index", "tx_hash", "block_hash"]


def transfers(txs: DataFrame) -> DataFrame:
    """Successful transfers of ether, each transaction hash once at its first row in time, addresses in lower case."""
    moved = txs.where((F.col("value") > 0) & (F.col("receipt_status") == 1) & F.col("to_address").isNotNull()).select(
        addr("hash").alias("tx_hash"), addr("block_hash").alias("block_hash"), "block_timestamp", "block_number", "transaction_index",
        addr("from_address").alias("sender"), addr("to_address").alias("receiver"), F.col("value").cast(WEI).alias("value"),
    )
    first = moved.groupBy("tx_hash").agg(F.min(F.struct(*ORDER, "sender", "receiver", "value")).alias("row"))
    return first.select("row.*")


def _numbered(txs: DataFrame) -> DataFrame:
    """Transfers with their place ``at`` (from 1) in the order of the whole ledger."""
    whole = transfers(txs).withColumn("ledger", F.lit(0))
    return running(whole, ["ledger"], ORDER, {"at": F.lit(1).cast("long")}).drop("ledger")


def trace_funds_forward(txs: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Every address that ether from ``sources`` could have reached in time order, by the first transfer that reached it.

    ``sources`` is by default the address with the most transfers. Addresses are labelled with
    the earliest arrival known so far. Each round follows the transfers of those addresses alone
    whose label changed in the last one, until none does, so there are as many rounds as
    the longest path has hops, and a few more where labels are corrected.
    """
    spark = txs.sparkSession
    path = scratch_path(spark, "trace-funds")
    _numbered(txs).write.parquet(path)
    moved = spark.read.parquet(path)
    if sources is None:
        top = moved.groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
        sources = [top.sender] if top else []
    start = [(s,) for s in sorted({s.lower() for s in sources})]
    # A source is there from the start, before the first transfer.
    labels = spark.createDataFrame(start, "address string").select(
        "address", F.lit(0).cast("long").alias("at"), F.lit(0).alias("hops"), F.lit(True).alias("changed")
    )
    edges = moved.select("sender", "receiver", F.col("at").alias("sent_at")).where("sender != receiver")
    while True:
        news = labels.where("changed").select(F.col("address").alias("sender"), "at", "hops")
        arrivals = edges.join(news, "sender").where("sent_at > at").select(
            F.col("receiver").alias("address"), F.col("sent_at").alias("at"), F.lit(0).alias("known"), (F.col("hops") + 1).alias("hops")
        )
        known = labels.select("address", "at", F.lit(1).alias("known"), "hops")
        old = F.max(F.when(F.col("known") == 1, F.struct("at", "hops")))
        # The same arrival counts again where its sender is now fewer or more hops away.
        new = F.min(F.struct("at", "known", "hops"))
        merged = arrivals.unionByName(known).groupBy("address").agg(new.alias("new"), old.alias("old"))
        labels = merged.select(
            "address", "new.at", "new.hops", (~F.struct("new.at", "new.hops").eqNullSafe(F.col("old"))).alias("changed")
        ).checkpoint()
        if not labels.where("changed").limit(1).count():
            break
    by = moved.select("at", F.col("block_timestamp").alias("reached_at"), "tx_hash", F.col("sender").alias("via_address"))
    return labels.join(by, "at", "left").select("address", "hops", "reached_at", "tx_hash", "via_address")


def ether_holding_time(txs: DataFrame) -> DataFrame:
    """What each address sent and still holds of the ether it received, and how long it held what it sent, first in, first out.

    No queue is walked. What lots can't cover is the most that sums sent ever exceeded sums received. The lots
    used up are then the first ones received, up to what they covered, so the mean holding time is the
    difference of two sums: of sending times and of receiving times, weighted by amount.
    """
    spark = txs.sparkSession
    path = scratch_path(spark, "holding-time")
    moved = transfers(txs).where("sender != receiver")
    none = F.lit(0).cast(WEI)
    sent = moved.select(F.col("sender").alias("address"), *ORDER, none.alias("received"), F.col("value").alias("sent"))
    received = moved.select(F.col("receiver").alias("address"), *ORDER, F.col("value").alias("received"), none.alias("sent"))
    flows = running(
        sent.unionByName(received), ["address"], ORDER, {"all_received": F.col("received"), "all_sent": F.col("sent")}
    ).withColumn("short", F.col("all_sent") - F.col("all_received"))
    # The row before had sent and received that much less.
    before = F.greatest(F.col("short") - F.col("sent") + F.col("received"), none)
    flows = running(flows, ["address"], ORDER, maxima={"uncovered_before": before})
    matched = F.col("sent") - F.greatest(F.col("short") - F.col("uncovered_before"), none)
    flows.select(
        "address", F.unix_micros("block_timestamp").alias("time"), "sent", "received", "all_received",
        F.when(F.col("sent") > 0, matched).otherwise(none).cast(WEI).alias("matched"),
    ).write.parquet(f"{path}/flows")
    flows = spark.read.parquet(f"{path}/flows")
    flows.groupBy("address").agg(
        F.count("*").alias("n"), F.min("time").alias("began"), wei_sum("sent").alias("sent_wei"),
        wei_sum("matched").alias("matched_wei"), wei_sum("received").alias("received_wei"),
    ).write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals")

    used = F.greatest(F.least("received", F.col("matched_wei") - F.col("all_received") + F.col("received")), none)
    seconds = (F.col("time") - F.col("began")) / 1e6
    held = F.sum((F.col("matched").cast("double") - F.when(F.col("received") > 0, used).otherwise(none).cast("double")) * seconds)
    return lookup(flows, totals, ["address"], "n").groupBy("address").agg(
        *(F.first(c).alias(c) for c in ("sent_wei", "matched_wei", "received_wei")), held.alias("held")
    ).select(
        "address", "sent_wei", "matched_wei", (F.col("received_wei") - F.col("matched_wei")).cast(WEI).alias("held_wei"),
        F.when(F.col("matched_wei") > 0, F.greatest(F.col("held") / F.col("matched_wei").cast("double"), F.lit(0.0))).alias("avg_holding_seconds"),
    )


def circular_transfers(txs: DataFrame) -> DataFrame:
    """Rings of three addresses with transfers from each to the next, once for each direction.

    A ring is found at the one of its addresses with the fewest partners, and only links to addresses with
    more of them are followed from there. A busy address is thus hardly ever a starting point, and never forms
    all pairs of its partners.
    """
    spark = txs.sparkSession
    path = scratch_path(spark, "rings")
    transfers(txs).where("sender != receiver").groupBy("sender", "receiver").agg(
        F.count("*").alias("n"), wei_sum("value").alias("wei"), F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last")
    ).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    ends = links.select(F.col("sender").alias("address"), F.lit(1).alias("out")).unionByName(links.select(F.col("receiver"), F.lit(0)).toDF("address", "out"))
    ends.groupBy("address").agg(F.count("*").alias("partners"), F.sum("out").alias("n_out"), F.sum(1 - F.col("out")).alias("n_in")).write.parquet(
        f"{path}/partners"
    )
    # In a ring every address sends and receives.
    partners = spark.read.parquet(f"{path}/partners").where("n_out > 0 and n_in > 0")

    def rank(role: str, n: str) -> DataFrame:
        return partners.select(F.col("address").alias(role), F.struct("partners", "address").alias(f"{role}_rank"), F.col(n).alias(f"{role}_n"))

    lookup(links, rank("sender", "n_out"), ["sender"], "sender_n").write.parquet(f"{path}/half")
    half = spark.read.parquet(f"{path}/half")
    ranked = lookup(half, rank("receiver", "n_in"), ["receiver"], "receiver_n")

    def link(source: str, target: str, number: int) -> DataFrame:
        figures = F.struct("n", "wei", "first", "last").alias(f"link_{number}")
        return ranked.select(F.col("sender").alias(source), F.col("receiver").alias(target), figures, "sender_rank", "receiver_rank")

    away = link("x", "y", 1).where("sender_rank < receiver_rank").drop("sender_rank", "receiver_rank")
    back = link("z", "x", 3).where("receiver_rank < sender_rank").drop("sender_rank", "receiver_rank")
    across = link("y", "z", 2).drop("sender_rank", "receiver_rank")
    rings = away.join(back, "x").where("y != z").join(across, ["y", "z"])
    parts = [F.col(f"link_{i}") for i in (1, 2, 3)]
    smallest = F.least("x", "y", "z")
    turned = [F.when(smallest == F.col(a), F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"))) for a, b, c in ("xyz", "yzx", "zxy")]
    ring = F.coalesce(*turned)
    return rings.select(
        ring["a"].alias("address_a"), ring["b"].alias("address_b"), ring["c"].alias("address_c"),
        sum((p["n"] for p in parts), F.lit(0)).alias("transfer_count"), F.least(*(p["wei"] for p in parts)).alias("ring_wei"),
        F.least(*(p["first"] for p in parts)).alias("first_at"), F.greatest(*(p["last"] for p in parts)).alias("last_at"),
    )
