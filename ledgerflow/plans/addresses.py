"""Address-level activity over the transactions table.

Addresses compare case-insensitively and are reported lower-cased. Hot
addresses (one contract can receive a tenth of all rows) are handled by
aggregating map-side before any shuffle on the address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import WEI, addr, count_if, fee_wei, utc_day, wei_sum, wei_sum_or_zero
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.operators.heavy_hitters import frequent_items
from ledgerflow.plans.common import unique_transactions


def _roles(txs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (transaction, role): the sender side and the recipient side."""
    extra = extra or []
    sent = txs.select(addr("from_address").alias("address"), F.lit(True).alias("is_sender"), *extra)
    received = txs.select(addr("to_address").alias("address"), F.lit(False).alias("is_sender"), *extra)
    return sent.unionByName(received).where(F.col("address").isNotNull())


def address_activity_summary(txs: DataFrame) -> DataFrame:
    """Per address: transactions sent and received, first and last activity, ether and fees."""
    rows = _roles(
        unique_transactions(txs).withColumn("fee", fee_wei()),
        ["block_timestamp", "value", "fee"],
    )
    s = F.col("is_sender")
    return rows.groupBy("address").agg(
        count_if(s).alias("sent_count"),
        count_if(~s).alias("received_count"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        wei_sum_or_zero(F.when(s, F.col("value"))).alias("sent_wei"),
        wei_sum_or_zero(F.when(~s, F.col("value"))).alias("received_wei"),
        wei_sum_or_zero(F.when(s, F.col("fee"))).alias("fee_paid_wei"),
    )


def _daily_role_flags(txs: DataFrame) -> DataFrame:
    """(day, address, sent, received): distinct active addresses per day with their roles."""
    rows = _roles(txs.select("from_address", "to_address", utc_day("block_timestamp").alias("day")), ["day"])
    return rows.groupBy("day", "address").agg(
        F.max(F.col("is_sender").cast("int")).alias("sent"),
        F.max((~F.col("is_sender")).cast("int")).alias("received"),
    )


def daily_active_addresses(txs: DataFrame) -> DataFrame:
    """Exact distinct senders, recipients and addresses per UTC day (two-level aggregation)."""
    return _daily_role_flags(txs).groupBy("day").agg(
        F.sum("sent").cast("bigint").alias("active_senders"),
        F.sum("received").cast("bigint").alias("active_recipients"),
        F.count(F.lit(1)).alias("active_addresses"),
    )


def approx_daily_active_addresses(txs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active addresses per day from HyperLogLog sketches.

    The sketches (``hll_sketch_agg``) merge across days and sources with
    ``hll_union_agg``; with 2^14 buckets the standard error is about 0.8%.
    """
    rows = _roles(txs.select("from_address", "to_address", utc_day("block_timestamp").alias("day")), ["day"])
    s = F.col("is_sender")
    sketches = rows.groupBy("day").agg(
        F.hll_sketch_agg(F.when(s, F.col("address")), lg_config_k).alias("senders_sketch"),
        F.hll_sketch_agg(F.when(~s, F.col("address")), lg_config_k).alias("recipients_sketch"),
        F.hll_sketch_agg("address", lg_config_k).alias("addresses_sketch"),
    )
    return sketches.select(
        "day",
        F.hll_sketch_estimate("senders_sketch").alias("est_senders"),
        F.hll_sketch_estimate("recipients_sketch").alias("est_recipients"),
        F.hll_sketch_estimate("addresses_sketch").alias("est_addresses"),
    )


def new_addresses_daily(txs: DataFrame) -> DataFrame:
    """Addresses seen for the first time each UTC day, and the running total."""
    per_addr = _daily_role_flags(txs).groupBy("address").agg(
        F.min("day").alias("first_day"),
        F.min(F.when(F.col("sent") == 1, F.col("day"))).alias("first_sent_day"),
    )
    daily = per_addr.groupBy(F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_addresses"),
        count_if(F.col("first_sent_day") == F.col("first_day")).alias("new_senders"),
    )
    # One row per day: a global running sum over a day-sized table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_addresses", F.sum("new_addresses").over(running).cast("bigint"))


def address_pair_flows(txs: DataFrame, min_tx: int = 5) -> DataFrame:
    """Successful transfers between sender and recipient pairs with at least ``min_tx`` of them."""
    rows = unique_transactions(txs.where((F.col("receipt_status") == 1) & F.col("to_address").isNotNull()))
    return (
        rows.groupBy(addr("from_address").alias("from_address"), addr("to_address").alias("to_address"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            wei_sum_or_zero("value").alias("total_value_wei"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        )
        .where(F.col("tx_count") >= min_tx)
    )


def sender_cohort_retention(txs: DataFrame, horizon: int = 13) -> DataFrame:
    """Of the senders first active on a day, how many send again k = 0..horizon days later."""
    active = txs.select(addr("from_address").alias("sender"), utc_day("block_timestamp").alias("day")).where(
        F.col("sender").isNotNull()
    ).distinct()
    cohorts = active.groupBy("sender").agg(F.min("day").alias("cohort_day"))
    last_day = txs.agg(F.max(utc_day("block_timestamp"))).first()[0]
    counts = (
        active.join(cohorts, on="sender")
        .withColumn("k", F.datediff("day", "cohort_day"))
        .where(F.col("k").between(0, horizon))
        .groupBy("cohort_day", "k").agg(F.count(F.lit(1)).alias("active_senders"))
    )
    sizes = cohorts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    # The (cohort, k) grid: one row per cohort day and offset, built by a generator.
    grid = sizes.select(
        "cohort_day", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(horizon), F.datediff(F.lit(last_day), "cohort_day")))).alias("k"),
    )
    return (
        grid.join(counts, on=["cohort_day", "k"], how="left")
        .select(
            "cohort_day", F.col("k").cast("int").alias("k"), "cohort_size",
            F.coalesce("active_senders", F.lit(0)).cast("bigint").alias("active_senders"),
        )
        .withColumn("retention", F.col("active_senders") / F.col("cohort_size"))
    )


def sender_nonce_gaps(txs: DataFrame) -> DataFrame:
    """Senders whose nonces skip or repeat across distinct transactions."""
    one = first_per_key(
        txs.select(addr("hash").alias("h"), "nonce", "from_address", "block_number", "block_hash"),
        ["h"], ["block_number", "block_hash"],
    ).select(addr("from_address").alias("from_address"), "nonce")
    per_nonce = one.groupBy("from_address", "nonce").agg(F.count(F.lit(1)).alias("n"))
    stats = per_nonce.groupBy("from_address").agg(
        F.sum("n").cast("bigint").alias("tx_count"),
        F.min("nonce").alias("min_nonce"),
        F.max("nonce").alias("max_nonce"),
        F.count("nonce").alias("distinct_nonces"),
    )
    return (
        stats.withColumn("missing_nonces", F.col("max_nonce") - F.col("min_nonce") + 1 - F.col("distinct_nonces"))
        .withColumn("repeated_nonces", F.col("tx_count") - F.col("distinct_nonces"))
        .where((F.col("missing_nonces") > 0) | (F.col("repeated_nonces") > 0))
    )


def sender_sessions(txs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each sender's activity into sessions separated by more than ``gap_minutes`` idle.

    Rows collapse to distinct (sender, timestamp) points and are ordered only
    within (sender, UTC day), so even a sender active in every block gives
    each task at most a day of points. A small per-(sender, day) table then
    links each day's first point to the previous active day's last point and
    numbers the sessions across days.
    """
    gap = gap_minutes * 60_000_000
    points = (
        unique_transactions(txs)
        .groupBy(addr("from_address").alias("from_address"), "block_timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", utc_day("block_timestamp"))
    )
    in_day = Window.partitionBy("from_address", "day").orderBy("block_timestamp")
    flagged = points.withColumn(
        "_gap", F.unix_micros("block_timestamp") - F.unix_micros(F.lag("block_timestamp").over(in_day))
    )
    days = flagged.groupBy("from_address", "day").agg(
        F.min("block_timestamp").alias("_first"),
        F.max("block_timestamp").alias("_last"),
        F.sum(F.when(F.col("_gap") > gap, 1).otherwise(0)).alias("_inner_starts"),
    )
    # One row per (sender, active day): these windows hold days, not transactions.
    by_day = Window.partitionBy("from_address").orderBy("day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn(
        "_first_new",
        F.when(prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > gap), 1).otherwise(0),
    ).withColumn("_starts", F.col("_first_new") + F.col("_inner_starts"))
    days = days.withColumn(
        "_offset",
        F.coalesce(F.sum("_starts").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("from_address", "day", "_first_new", "_offset")
    starts = F.when(F.col("_gap").isNull(), F.col("_first_new")).when(F.col("_gap") > gap, 1).otherwise(0)
    numbered = (
        flagged.join(days, on=["from_address", "day"])
        .withColumn("_new", starts)
        .withColumn(
            "session_no",
            (F.col("_offset") + F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .cast("int"),
        )
    )
    return numbered.groupBy("from_address", "session_no").agg(
        F.min("block_timestamp").alias("session_start"),
        F.max("block_timestamp").alias("session_end"),
        F.sum("n").cast("bigint").alias("tx_count"),
    )


def first_funder(txs: DataFrame) -> DataFrame:
    """For each recipient of ether, the first successful transfer into it."""
    rows = txs.where((F.col("receipt_status") == 1) & (F.col("value") > 0) & F.col("to_address").isNotNull()).select(
        addr("to_address").alias("address"), addr("from_address").alias("funder"),
        F.col("block_timestamp").alias("funded_at"), F.col("value").alias("amount_wei"),
        addr("hash").alias("tx_hash"), "block_number", "transaction_index", addr("block_hash").alias("bh"),
    )
    first = first_per_key(
        rows, ["address"], ["funded_at", "block_number", "transaction_index", "tx_hash", "bh"]
    )
    return first.select("address", "funder", "funded_at", "amount_wei", "tx_hash")


def _top(df: DataFrame, order, k: int) -> DataFrame:
    """Global top ``k`` (a per-partition top-k then a k-row merge) with rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_fee_payers(txs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` senders that paid the most in fees."""
    per = unique_transactions(txs).groupBy(addr("from_address").alias("from_address")).agg(
        wei_sum_or_zero(fee_wei()).alias("total_fee_wei"), F.count(F.lit(1)).alias("tx_count")
    )
    return _top(per, [F.col("total_fee_wei").desc(), F.col("from_address").asc()], k).select(
        "rank", "from_address", "total_fee_wei", "tx_count"
    )


def top_receivers_by_count(txs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-called recipients by transaction count, with distinct senders and fees."""
    rows = unique_transactions(txs.where(F.col("to_address").isNotNull())).select(
        addr("to_address").alias("to_address"), addr("from_address").alias("sender"), fee_wei().alias("fee")
    )
    # Count distinct senders in two map-side-combined steps: (recipient, sender), then recipient.
    pairs = rows.groupBy("to_address", "sender").agg(F.count(F.lit(1)).alias("n"), wei_sum("fee").alias("fee"))
    per = pairs.groupBy("to_address").agg(
        F.sum("n").cast("bigint").alias("tx_count"),
        F.count("sender").alias("sender_count"),
        wei_sum_or_zero("fee").alias("total_fee_wei"),
    )
    all_tx = rows.count()
    top = _top(per, [F.col("tx_count").desc(), F.col("to_address").asc()], k)
    return top.select(
        "rank", "to_address", "tx_count", "sender_count", "total_fee_wei",
        (F.col("tx_count") / F.lit(all_tx)).alias("share"),
    )


def address_daily_net_flow(txs: DataFrame) -> DataFrame:
    """Per address and UTC day: ether received minus sent by successful transactions, and its running total."""
    ok = unique_transactions(txs.where(F.col("receipt_status") == 1)).select(
        "from_address", "to_address", utc_day("block_timestamp").alias("day"),
        F.coalesce(F.col("value"), F.lit(0)).cast(WEI).alias("value"),
    )
    flows = _roles(ok, ["day", "value"])
    daily = flows.groupBy("address", "day").agg(
        wei_sum_or_zero(F.when(~F.col("is_sender"), F.col("value"))).alias("inflow_wei"),
        wei_sum_or_zero(F.when(F.col("is_sender"), F.col("value"))).alias("outflow_wei"),
    ).withColumn("net_wei", (F.col("inflow_wei") - F.col("outflow_wei")).cast(WEI))
    # One row per (address, day): the running window holds an address's days, not its rows.
    running = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_net_wei", F.sum("net_wei").over(running).cast(WEI))


def approx_heavy_receivers(txs: DataFrame, support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Recipients of at least ``support`` of all rows, from one bounded-memory pass.

    Every row counts (repeats included). Estimates are off by at most ``epsilon``
    of all rows.
    """
    rows = txs.where(F.col("to_address").isNotNull()).select(addr("to_address").alias("to_address"))
    found = frequent_items(rows, "to_address", support, epsilon)
    return found.select(F.col("item").alias("to_address"), F.col("est").cast("bigint").alias("est_count"))


def nonce_replacements(txs: DataFrame) -> DataFrame:
    """(sender, nonce) pairs used by more than one distinct transaction hash.

    A sender can replace a pending transaction (speed-up or cancel) by sending
    another with the same nonce; both may appear in exports across reorgs.
    """
    rows = txs.select(
        addr("from_address").alias("from_address"), "nonce", addr("hash").alias("hash"), "gas_price"
    ).distinct()
    # A (sender, nonce) group holds the few hashes competing for one slot, so the set is small.
    grouped = rows.groupBy("from_address", "nonce").agg(
        F.sort_array(F.collect_set("hash")).alias("hashes"),
        F.min("gas_price").alias("min_gas_price"),
        F.max("gas_price").alias("max_gas_price"),
    )
    return grouped.where(F.size("hashes") >= 2).select(
        "from_address", "nonce", F.size("hashes").cast("bigint").alias("hash_count"), "hashes",
        "min_gas_price", "max_gas_price",
    )
