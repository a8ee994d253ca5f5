"""Batch jobs: each reads the ledger tables under ``root`` and returns its result.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet`` (``chain_txs``, ``chain_blocks``,
``topic_messages``, ``export_lines``, ``event_logs``, ``tx_receipts``,
``reward_schedule``). Jobs that write tables or topics put
them under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import addresses, blocks, calls, clones, costs, dashboard, events, exports, funds, graphs, integrity, miners, models, summaries, topics
from ledgerflow.session import scratch_path
from ledgerflow.sinks.serving import BATCH_COLUMNS, ServingTable
from ledgerflow.functions import codec
from ledgerflow.sinks.topics import TopicSink, publish, read_published, require_keys
from ledgerflow.sources import csv_export, tables
from ledgerflow.sources.topics import TopicSource, read_batch, read_stream
from ledgerflow.streaming import ingest as ingest_jobs
from ledgerflow.streaming import live, replay
from ledgerflow.streaming.runner import drain


def _txs(spark: SparkSession, root: str) -> DataFrame:
    return tables.transactions(spark, root)


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return tables.blocks(spark, root)


# Fees, value and failures per day.
def daily_avg_ether_cost(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_avg_ether_cost(_txs(spark, root))


def narrow_profile_avg_ether_cost(spark: SparkSession, root: str) -> DataFrame:
    return costs.narrow_profile_avg_ether_cost(_txs(spark, root))


def daily_fee_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_fee_percentiles(_txs(spark, root))


def approx_daily_fee_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return costs.approx_daily_fee_quantiles(_txs(spark, root))


def fee_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return costs.fee_anomaly_flags(_txs(spark, root))


def daily_value_transferred(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_value_transferred(_txs(spark, root))


def daily_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_failure_rate(_txs(spark, root))


def gas_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return costs.gas_price_histogram(_txs(spark, root))


# Addresses.
def address_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_activity_summary(_txs(spark, root))


def daily_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    return addresses.daily_active_addresses(_txs(spark, root))


def approx_daily_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    return addresses.approx_daily_active_addresses(_txs(spark, root))


def new_addresses_daily(spark: SparkSession, root: str) -> DataFrame:
    return addresses.new_addresses_daily(_txs(spark, root))


def address_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_pair_flows(_txs(spark, root))


def sender_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return addresses.sender_cohort_retention(_txs(spark, root))


def sender_nonce_gaps(spark: SparkSession, root: str) -> DataFrame:
    return addresses.sender_nonce_gaps(_txs(spark, root))


def sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    return addresses.sender_sessions(_txs(spark, root))


def first_funder(spark: SparkSession, root: str) -> DataFrame:
    return addresses.first_funder(_txs(spark, root))


def top_fee_payers(spark: SparkSession, root: str) -> DataFrame:
    return addresses.top_fee_payers(_txs(spark, root))


def top_receivers_by_count(spark: SparkSession, root: str) -> DataFrame:
    return addresses.top_receivers_by_count(_txs(spark, root))


def address_daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_daily_net_flow(_txs(spark, root))


# Calls and contracts.
def method_selector_usage(spark: SparkSession, root: str) -> DataFrame:
    return calls.method_selector_usage(_txs(spark, root))


def contract_creations(spark: SparkSession, root: str) -> DataFrame:
    return calls.contract_creations(_txs(spark, root))


def contract_failure_leaders(spark: SparkSession, root: str) -> DataFrame:
    return calls.contract_failure_leaders(_txs(spark, root))


def whale_transfers(spark: SparkSession, root: str) -> DataFrame:
    return calls.whale_transfers(_txs(spark, root))


def daily_top_gas_consumers(spark: SparkSession, root: str) -> DataFrame:
    return calls.daily_top_gas_consumers(_txs(spark, root))


def cumulative_gas_check(spark: SparkSession, root: str) -> DataFrame:
    return calls.cumulative_gas_check(_txs(spark, root))


# Blocks and the chain.
def daily_block_metrics(spark: SparkSession, root: str) -> DataFrame:
    return blocks.daily_block_metrics(_blocks(spark, root))


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    return blocks.block_interval_stats(_blocks(spark, root))


def miner_daily_share(spark: SparkSession, root: str) -> DataFrame:
    return blocks.miner_daily_share(_blocks(spark, root))


def empty_block_report(spark: SparkSession, root: str) -> DataFrame:
    return blocks.empty_block_report(_blocks(spark, root))


def height_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return blocks.height_gap_report(_blocks(spark, root))


def reorg_heights(spark: SparkSession, root: str) -> DataFrame:
    return blocks.reorg_heights(_blocks(spark, root))


def canonical_chain(spark: SparkSession, root: str) -> DataFrame:
    return blocks.canonical_chain(_blocks(spark, root))


def base_fee_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return blocks.base_fee_moving_average(_blocks(spark, root))


def miner_tip_revenue(spark: SparkSession, root: str) -> DataFrame:
    return blocks.miner_tip_revenue(_txs(spark, root), _blocks(spark, root))


def tip_by_block_position(spark: SparkSession, root: str) -> DataFrame:
    return blocks.tip_by_block_position(_txs(spark, root), _blocks(spark, root))


def underpriced_transactions(spark: SparkSession, root: str) -> DataFrame:
    return blocks.underpriced_transactions(_txs(spark, root), _blocks(spark, root))


def history_miner_totals(spark: SparkSession, root: str) -> DataFrame:
    return blocks.history_miner_totals(_blocks(spark, root), _txs(spark, root))


# Integrity.
def block_tx_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return integrity.block_tx_reconciliation(_blocks(spark, root), _txs(spark, root))


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_transactions(_txs(spark, root), _blocks(spark, root))


def reorged_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.reorged_transaction_report(_txs(spark, root), _blocks(spark, root))


def narrow_type_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.narrow_type_loss_report(_txs(spark, root), _blocks(spark, root))


def codec_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    return integrity.codec_roundtrip_check(_txs(spark, root), _blocks(spark, root))


def canonical_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Resolve transactions to canonical blocks and write the resolved table."""
    resolved = integrity.canonical_transactions(_txs(spark, root), _blocks(spark, root))
    out = scratch_path(spark, "canonical_transactions")
    resolved.write.parquet(out)
    return spark.read.parquet(out)


# Graphs and models.
def address_connected_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.address_connected_components(_txs(spark, root))


def address_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.address_pagerank(_txs(spark, root))


def tx_failure_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.tx_failure_classifier(_txs(spark, root), model_path=scratch_path(spark, "tx_failure_model"))


def gas_used_estimator(spark: SparkSession, root: str) -> DataFrame:
    return models.gas_used_estimator(_txs(spark, root), model_path=scratch_path(spark, "gas_used_model"))


def address_behavior_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.address_behavior_clusters(_txs(spark, root))


# Topics read as a batch.
def _topic_source(root: str) -> TopicSource:
    return TopicSource(path=tables.table_path(root, "topic_messages"))


def _all_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_batch(spark, _topic_source(root))


def batch_topic_history_metrics(spark: SparkSession, root: str) -> DataFrame:
    return topics.batch_topic_history_metrics(_all_messages(spark, root))


def republished_message_report(spark: SparkSession, root: str) -> DataFrame:
    return topics.republished_message_report(_all_messages(spark, root))


def message_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    return topics.message_lateness_report(_all_messages(spark, root))


def block_stream_export_diff(spark: SparkSession, root: str) -> DataFrame:
    return topics.block_stream_export_diff(_all_messages(spark, root), _blocks(spark, root))


def stream_export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return topics.stream_export_reconciliation(_all_messages(spark, root), _txs(spark, root))


def upsert_blocks_by_hash(spark: SparkSession, root: str) -> DataFrame:
    """Merge decoded block messages into the blocks serving table, keyed by hash."""
    updates = topics.decoded(_all_messages(spark, root), "blocks", "blocks")
    merged = topics.merge_blocks_by_hash(_blocks(spark, root), updates)
    out = scratch_path(spark, "blocks_serving")
    merged.write.parquet(out)
    return spark.read.parquet(out)


# CSV exports.
def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.export_lines(spark, root)


def csv_export_validation(spark: SparkSession, root: str) -> DataFrame:
    """Classify bad export lines and write them to a quarantine table."""
    bad = exports.csv_export_validation(_lines(spark, root))
    out = scratch_path(spark, "export_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def csv_history_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Load all transaction export files into one day-partitioned history table."""
    accepted, rejected = exports.history_rows(_lines(spark, root))
    out = scratch_path(spark, "transactions_history")
    accepted.write.partitionBy("day").parquet(out)
    spark.createDataFrame([(rejected.count(),)], "rejected_lines bigint").write.parquet(out + "_load_report")
    df = spark.read.parquet(out)
    return df.select(*schemas.TRANSACTION_COLUMNS, "day")


def duplicate_export_files(spark: SparkSession, root: str) -> DataFrame:
    return exports.duplicate_export_files(_lines(spark, root))


def csv_typed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return exports.csv_typed_reconciliation(_lines(spark, root), _txs(spark, root))


def bulk_publish_transactions(spark: SparkSession, root: str, file: str | None = None) -> DataFrame:
    """Publish every row of one transactions CSV file (default: the first by name) to the topic."""
    lines = _lines(spark, root)
    if file is None:
        first = lines.where(F.col("file").startswith("transactions/")).agg(F.min("file")).first()
        file = first[0]
    sink = TopicSink(path=scratch_path(spark, "topics"))
    publish(exports.transaction_messages(lines, file), sink)
    return read_published(spark, sink).select("topic", "key", "value")


def paced_replay_to_topics(spark: SparkSession, root: str) -> DataFrame:
    """Replay all export files to both topics at 50 messages per 5 seconds per topic."""
    base = scratch_path(spark, "paced_replay")
    sink = TopicSink(path=f"{base}/topics")
    replay.paced_replay(spark, _lines(spark, root), sink, f"{base}/staging", f"{base}/checkpoints")
    return read_published(spark, sink).select("topic", "key", "value", "step")


# Dashboards.
def daily_chain_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Compute the daily dashboard and write it, replacing the days it recomputes."""
    table = ServingTable(path=scratch_path(spark, "daily_dashboard"), partition_by=["day"])
    return dashboard.refresh_daily_dashboard(spark, _txs(spark, root), _blocks(spark, root), table)


# Streams.
def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "ingest_transactions")
    sink = ServingTable(path=table)
    ingest_jobs.ingest(spark, _topic_source(root), "transactions", sink, ckpt)
    return sink.rows(spark).select(*schemas.TRANSACTION_COLUMNS)


def stream_ingest_blocks(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "ingest_blocks")
    sink = ServingTable(path=table)
    ingest_jobs.ingest(spark, _topic_source(root), "blocks", sink, ckpt)
    return sink.rows(spark).select(*schemas.BLOCK_COLUMNS)


def dedup_ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "dedup_ingest")
    sink = ServingTable(path=table)
    drain([ingest_jobs.start_dedup_ingest(spark, _topic_source(root), sink, ckpt)])
    return ingest_jobs.earliest_messages(sink.rows(spark))


def decode_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "quarantine_ingest")
    sink, quarantine = ServingTable(path=f"{base}/transactions"), ServingTable(path=f"{base}/quarantine")
    drain([ingest_jobs.start_quarantine_ingest(spark, _topic_source(root), sink, quarantine, f"{base}/checkpoint")])
    return quarantine.rows(spark).select("partition", "offset", "payload", "reason")


# Day-, hour- and window-keyed stream state stays small at any data volume.
PERIOD_STATE_PARTITIONS = 8


def _changelog(
    spark: SparkSession, name: str, rows: DataFrame, mode: str = "update", state_partitions: int | None = None
) -> DataFrame:
    table, ckpt = _stream_paths(spark, name)
    sink = ServingTable(path=table)
    drain([live.start_changelog(rows, sink, ckpt, output_mode=mode, state_partitions=state_partitions)])
    return sink.read(spark)


def live_avg_ether_cost(spark: SparkSession, root: str) -> DataFrame:
    log = _changelog(spark, "live_avg_ether_cost", live.daily_cost_stream(spark, _topic_source(root)),
                     state_partitions=PERIOD_STATE_PARTITIONS)
    return live.daily_cost_view(log)


def hourly_tx_count_stream(spark: SparkSession, root: str) -> DataFrame:
    log = _changelog(spark, "hourly_tx_count", live.hourly_count_stream(spark, _topic_source(root)),
                     state_partitions=PERIOD_STATE_PARTITIONS)
    return live.current(log, ["window_start"]).select("window_start", "tx_count", "total_fee_wei", "failed_count")


def sliding_fee_stream(spark: SparkSession, root: str) -> DataFrame:
    log = _changelog(spark, "sliding_fee", live.sliding_fee_stream(spark, _topic_source(root)),
                     state_partitions=PERIOD_STATE_PARTITIONS)
    return live.sliding_fee_view(log)


def watermarked_hourly_fees_stream(spark: SparkSession, root: str) -> DataFrame:
    log = _changelog(spark, "watermarked_hourly_fees", live.watermarked_hourly_fees(spark, _topic_source(root)),
                     "append", state_partitions=PERIOD_STATE_PARTITIONS)
    return log.drop(*BATCH_COLUMNS)


def stream_dedup_by_hash(spark: SparkSession, root: str) -> DataFrame:
    log = _changelog(spark, "stream_dedup", live.first_seen_hashes(spark, _topic_source(root)))
    return live.current(log, ["hash"]).select("hash", "block_hash", "block_number", "block_timestamp", "partition", "offset")


def stream_block_tx_join(spark: SparkSession, root: str) -> DataFrame:
    log = _changelog(spark, "stream_join", live.block_tx_join_stream(spark, _topic_source(root)), "append")
    return live.block_tx_join_view(log)


def stream_join_with_time_bound(spark: SparkSession, root: str, within: str = "1 hour") -> DataFrame:
    """Pairs of a transaction message and a message of its block that arrived close together, appended as they are found."""
    pairs = live.message_pairs(spark, _topic_source(root), within)
    return _changelog(spark, "bounded_join", pairs, "append").select(*pairs.columns)


def approx_heavy_receivers(spark: SparkSession, root: str) -> DataFrame:
    return addresses.approx_heavy_receivers(_txs(spark, root))


def daily_miner_concentration(spark: SparkSession, root: str) -> DataFrame:
    return blocks.daily_miner_concentration(_blocks(spark, root))


def hourly_gas_market(spark: SparkSession, root: str) -> DataFrame:
    return blocks.hourly_gas_market(_txs(spark, root), _blocks(spark, root))


# Building blocks of the ingest pipeline, each runnable on its own.
def _transaction_files(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file").startswith("transactions/"))


def csv_scan_file(spark: SparkSession, root: str, file: str | None = None) -> DataFrame:
    """Typed rows of one headerless transactions export file (default: the first by name)."""
    lines = _lines(spark, root)
    if file is None:
        file = _transaction_files(lines).agg(F.min("file")).first()[0]
    return csv_export.parse_lines(lines.where(F.col("file") == file), "transactions")


def csv_scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every transactions export file."""
    return csv_export.parse_lines(_lines(spark, root), "transactions")


def csv_scan_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every blocks export file."""
    return csv_export.parse_lines(_lines(spark, root), "blocks")


def encode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction row as a (key, value) message."""
    return codec.encode(_txs(spark, root), "transactions")


def encode_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every block row as a (key, value) message."""
    return codec.encode(_blocks(spark, root), "blocks")


def payload_text(spark: SparkSession, root: str) -> DataFrame:
    """Each message's payload as UTF-8 text (key, partition, offset and broker time dropped)."""
    return _all_messages(spark, root).select(codec.payload_text("value").alias("value"))


def decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction messages parsed into one struct column ``transaction``."""
    msgs = _all_messages(spark, root).where(F.col("topic") == "transactions")
    return msgs.select(codec.decode_struct(codec.payload_text("value"), "transactions").alias("transaction"))


def decode_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block messages parsed into one struct column ``block``."""
    msgs = _all_messages(spark, root).where(F.col("topic") == "blocks")
    return msgs.select(codec.decode_struct(codec.payload_text("value"), "blocks").alias("block"))


def decode_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload is NULL or not a JSON object, with the topic, position and payload text."""
    text = codec.payload_text("value")
    return _all_messages(spark, root).where(F.col("value").isNull() | ~codec.is_json_object(text)).select(
        "topic", "partition", "offset", text.alias("payload")
    )


def flatten_struct(spark: SparkSession, root: str) -> DataFrame:
    """Decoded transaction structs flattened to the 17 columns in schema order."""
    return decode_transactions(spark, root).select("transaction.*")


def publish_batch(spark: SparkSession, root: str) -> DataFrame:
    """Publish every transaction row to the transactions topic in one batch write."""
    sink = TopicSink(path=scratch_path(spark, "topics"))
    publish(encode_transactions(spark, root), sink, topic="transactions")
    return read_published(spark, sink).select("topic", "key", "value")


def publish_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Publish transactions keyed by hash with acknowledgement from all replicas; a NULL key fails first."""
    msgs = encode_transactions(spark, root)
    require_keys(msgs)
    sink = TopicSink(path=scratch_path(spark, "topics"), acks="all")
    publish(msgs, sink, topic="transactions")
    return read_published(spark, sink).select("topic", "key", "value")


def publish_two_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish both tables in one write: each row carries its own topic."""
    both = encode_transactions(spark, root).withColumn("topic", F.lit("transactions")).unionByName(
        encode_blocks(spark, root).withColumn("topic", F.lit("blocks"))
    )
    require_keys(both)
    sink = TopicSink(path=scratch_path(spark, "topics"))
    publish(both, sink)
    return read_published(spark, sink).select("topic", "key", "value")


def jdbc_append_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Append decoded transaction messages to the transactions serving table."""
    sink = ServingTable(path=scratch_path(spark, "transactions_serving"))
    sink.append(flatten_struct(spark, root))
    return sink.rows(spark).select(*schemas.TRANSACTION_COLUMNS)


def jdbc_append_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Append decoded block messages to the blocks serving table."""
    sink = ServingTable(path=scratch_path(spark, "blocks_serving"))
    sink.append(decode_blocks(spark, root).select("block.*"))
    return sink.rows(spark).select(*schemas.BLOCK_COLUMNS)


def stream_source_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the transactions topic, as the stream source delivers it from the earliest offset."""
    return _stream_records(spark, root, "transactions")


def stream_source_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the blocks topic, as the stream source delivers it from the earliest offset."""
    return _stream_records(spark, root, "blocks")


def _stream_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, f"records_{topic}")
    sink = ServingTable(path=table)
    query = (
        read_stream(spark, _topic_source(root), topic).writeStream
        .foreachBatch(lambda df, batch_id: sink.write_batch(df, batch_id))
        .option("checkpointLocation", ckpt)
        .start()
    )
    drain([query])
    return sink.rows(spark).select(*schemas.MESSAGE_SCHEMA.fieldNames())


def stream_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Decoded transactions appended by a stateless stream on a 2-second processing-time trigger."""
    table, ckpt = _stream_paths(spark, "trigger")
    sink = ServingTable(path=table)
    rows = ingest_jobs.decoded_stream(spark, _topic_source(root), "transactions")
    query = (
        rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", ckpt)
        .trigger(processingTime="2 seconds").outputMode("append").start()
    )
    drain([query])
    return sink.read(spark).select(*schemas.TRANSACTION_COLUMNS)


def stream_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-batch of decoded transactions handed to the serving-table writer."""
    return stream_ingest_transactions(spark, root)


def stream_two_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both topics ingested by two concurrent queries; rows landed per table."""
    base = scratch_path(spark, "two_tables")
    tx, bl = ServingTable(path=f"{base}/transactions"), ServingTable(path=f"{base}/blocks")
    ingest_jobs.ingest_both(spark, _topic_source(root), tx, bl, f"{base}/checkpoints")
    counts = [("transactions", tx.rows(spark).count()), ("blocks", bl.rows(spark).count())]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def block_fullness_histogram(spark: SparkSession, root: str) -> DataFrame:
    return blocks.block_fullness_histogram(_blocks(spark, root))


def nonce_replacements(spark: SparkSession, root: str) -> DataFrame:
    return addresses.nonce_replacements(_txs(spark, root))


def daily_gas_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_gas_price_percentiles(_txs(spark, root))


# Contract events and what miners earn.
def token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Write typed token transfers, and transfer events that break the standard to a quarantine table."""
    transfers, broken = events.decode_transfers(tables.read_table(spark, root, "event_logs"))
    out = scratch_path(spark, "token_transfers")
    transfers.write.parquet(f"{out}/transfers")
    broken.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/transfers")


def token_holder_balances(spark: SparkSession, root: str) -> DataFrame:
    return events.token_holder_balances(tables.read_table(spark, root, "event_logs"), _blocks(spark, root))


def contract_event_usage(spark: SparkSession, root: str) -> DataFrame:
    return events.contract_event_usage(tables.read_table(spark, root, "event_logs"), _txs(spark, root))


def miner_reward_history(spark: SparkSession, root: str) -> DataFrame:
    receipts, schedule = (tables.read_table(spark, root, name) for name in ("tx_receipts", "reward_schedule"))
    return miners.miner_reward_history(_blocks(spark, root), _txs(spark, root), receipts, schedule)


def sandwich_candidates(spark: SparkSession, root: str) -> DataFrame:
    return miners.sandwich_candidates(_txs(spark, root))


def run_live_ingest(spark: SparkSession, root: str, max_per_trigger: int | None = None) -> DataFrame:
    """Ingest both live topics side by side and report what landed in each serving table."""
    base = scratch_path(spark, "live_ingest")
    sinks = {name: ServingTable(path=f"{base}/{name}") for name in ("transactions", "blocks")}
    ingest_jobs.ingest_both(
        spark, _topic_source(root), sinks["transactions"], sinks["blocks"], f"{base}/checkpoints", max_per_trigger=max_per_trigger
    )
    return ingest_jobs.landed(spark, sinks["transactions"], sinks["blocks"])


# Where ether went.
def trace_funds_forward(spark: SparkSession, root: str) -> DataFrame:
    return funds.trace_funds_forward(_txs(spark, root))


def ether_holding_time(spark: SparkSession, root: str) -> DataFrame:
    return funds.ether_holding_time(_txs(spark, root))


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    return funds.circular_transfers(_txs(spark, root))


def stored_activity_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary for each day, and report the week up to each day from these alone."""
    store = ServingTable(path=scratch_path(spark, "activity_summaries"), partition_by=["day"])
    summaries.update_summaries(store, _txs(spark, root))
    return summaries.activity_over_days(spark, store)


def contract_code_clones(spark: SparkSession, root: str) -> DataFrame:
    return clones.contract_code_clones(_txs(spark, root), _blocks(spark, root))
