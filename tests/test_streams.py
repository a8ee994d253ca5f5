"""Streaming jobs end equal to the batch computation over the same messages."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import diff
from ledgerflow import jobs, schemas
from ledgerflow.functions import codec
from ledgerflow.functions.columns import addr
from ledgerflow.plans import costs
from ledgerflow.session import scratch_path
from ledgerflow.sinks.serving import ServingTable
from ledgerflow.sources import tables
from ledgerflow.sources.topics import TopicSource
from ledgerflow.streaming import ingest


def decoded(spark, folder, table):
    msgs = tables.messages(spark, folder).where(F.col("topic") == table)
    return codec.decode(msgs, table, keep=["partition", "offset", "timestamp"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_transactions_keeps_every_message(spark, sf001):
    got = jobs.stream_ingest_transactions(spark, sf001)
    expected = decoded(spark, sf001, "transactions").select(*schemas.TRANSACTION_COLUMNS)
    assert got.columns == schemas.TRANSACTION_COLUMNS
    assert not diff(rows(got), rows(expected))


def test_ingest_blocks_keeps_every_message(spark, sf001):
    got = jobs.stream_ingest_blocks(spark, sf001)
    expected = decoded(spark, sf001, "blocks").select(*schemas.BLOCK_COLUMNS)
    assert not diff(rows(got), rows(expected))


def test_both_ingests_run_together(spark, sf001):
    base = scratch_path(spark, "both")
    tx, bl = ServingTable(path=f"{base}/tx"), ServingTable(path=f"{base}/bl")
    source = TopicSource(path=tables.table_path(sf001, "topic_messages"))
    ingest.ingest_both(spark, source, tx, bl, f"{base}/ckpt")
    msgs = tables.messages(spark, sf001)
    assert tx.rows(spark).count() == msgs.where("topic = 'transactions'").count()
    assert bl.rows(spark).count() == msgs.where("topic = 'blocks'").count()


def test_live_average_ends_equal_to_batch(spark, sf001):
    live = jobs.live_avg_ether_cost(spark, sf001)
    d = decoded(spark, sf001, "transactions").where(F.col("block_timestamp").isNotNull())
    batch = costs.fee_summary(d.withColumn("fee", F.col("receipt_gas_used").cast("decimal(19,0)") * F.col("gas_price").cast("decimal(19,0)")),
                              "period", F.date_trunc("day", "block_timestamp"))
    assert not diff(rows(live), rows(batch.select(*live.columns)))


def test_hourly_and_sliding_windows_count_every_row(spark, sf001):
    hourly = jobs.hourly_tx_count_stream(spark, sf001)
    sliding = jobs.sliding_fee_stream(spark, sf001)
    n = decoded(spark, sf001, "transactions").where(F.col("block_timestamp").isNotNull()).count()
    assert hourly.agg(F.sum("tx_count")).first()[0] == n
    assert sliding.agg(F.sum("tx_count")).first()[0] == 4 * n


def test_stream_dedup_emits_each_hash_once(spark, sf001):
    out = jobs.stream_dedup_by_hash(spark, sf001)
    d = decoded(spark, sf001, "transactions").where(F.col("hash").isNotNull())
    assert out.count() == d.select(addr("hash")).distinct().count()
    assert out.groupBy("hash").count().where("count > 1").count() == 0


def test_stream_join_matches_batch_join(spark, sf001):
    out = jobs.stream_block_tx_join(spark, sf001)
    tx = decoded(spark, sf001, "transactions").where(F.col("hash").isNotNull() & F.col("block_hash").isNotNull())
    bl = decoded(spark, sf001, "blocks").where(F.col("hash").isNotNull())
    pairs = tx.select(addr("hash").alias("h"), addr("block_hash").alias("b")).distinct().join(
        bl.select(addr("hash").alias("b")).distinct(), on="b"
    )
    assert out.count() == pairs.count()


def test_quarantine_reasons(spark, sf001):
    bad = {(r.partition, r.offset): r.reason for r in jobs.decode_with_quarantine(spark, sf001).collect()}
    msgs = tables.messages(spark, sf001).where("topic = 'transactions'")
    assert all(reason for reason in bad.values())
    good_plus_bad = len(bad) + decoded(spark, sf001, "transactions").where(
        " AND ".join(f"{c} IS NOT NULL" for c in schemas.TRANSACTION_REQUIRED)
    ).count()
    assert good_plus_bad == msgs.count()


def test_paced_replay_respects_the_cap(spark, data_dir):
    out = jobs.paced_replay_to_topics(spark, f"{data_dir}/sf0.001")
    lines = tables.export_lines(spark, f"{data_dir}/sf0.001")
    non_blank = lines.where(F.regexp_replace("line", "\r$", "") != "").count()
    assert out.count() == non_blank
    steps = out.groupBy("topic", "step").count().collect()
    assert all(1 <= r["count"] <= 50 for r in steps)


def test_failure_of_one_ingest_stops_both(spark, sf001, tmp_path):
    base = scratch_path(spark, "both_fail")
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a plain file where the blocks table should be")
    tx, bl = ServingTable(path=f"{base}/tx"), ServingTable(path=str(blocker))
    source = TopicSource(path=tables.table_path(sf001, "topic_messages"))
    with pytest.raises(Exception):
        ingest.ingest_both(spark, source, tx, bl, f"{base}/ckpt")
    assert not [q for q in spark.streams.active]


def test_stream_dedup_keeps_earliest_message(spark, sf001):
    best = {}
    for r in decoded(spark, sf001, "transactions").collect():
        if r.hash is None:
            continue
        order = (r.msg_timestamp, r.msg_partition, r.msg_offset)
        h = r.hash.lower()
        if h not in best or order < best[h][0]:
            best[h] = (order, (h, r.block_hash, r.block_number, r.block_timestamp, r.msg_partition, r.msg_offset))
    got = rows(jobs.stream_dedup_by_hash(spark, sf001))
    assert not diff(got, [v for _, v in best.values()])


def test_stream_join_rows_match_python(spark, sf001):
    txs, blocks = {}, {}
    for r in decoded(spark, sf001, "transactions").collect():
        if r.hash is None or r.block_hash is None:
            continue
        key, order = (r.hash.lower(), r.block_hash.lower()), (r.msg_timestamp, r.msg_partition, r.msg_offset)
        if key not in txs or order < txs[key][0]:
            txs[key] = (order, r)
    for r in decoded(spark, sf001, "blocks").collect():
        if r.hash is None:
            continue
        order = (r.msg_timestamp, r.msg_partition, r.msg_offset)
        if r.hash.lower() not in blocks or order < blocks[r.hash.lower()][0]:
            blocks[r.hash.lower()] = (order, r)
    expected = []
    for (h, bh), (_, t) in txs.items():
        if bh in blocks:
            b = blocks[bh][1]
            parts = (t.gas_price, b.base_fee_per_gas, t.receipt_gas_used)
            tip = None if None in parts else (t.gas_price - b.base_fee_per_gas) * t.receipt_gas_used
            expected.append((h, bh, b.number, b.miner.lower() if b.miner else None, b.base_fee_per_gas, tip))
    assert not diff(rows(jobs.stream_block_tx_join(spark, sf001)), expected)


def _messages(spark, rows):
    """Made-up transaction messages: (hash, block number or None, nonce, broker second, offset)."""
    data = []
    for name, height, nonce, second, offset in rows:
        number = "" if height is None else f', "block_number": {height}'
        value = f'{{"hash": "{name}", "block_hash": "0xb", "nonce": {nonce}{number}}}'
        data.append((name.encode(), value.encode(), "transactions", 0, offset, datetime(2023, 3, 1, 0, 0, second), 0))
    return spark.createDataFrame(data, schemas.MESSAGE_SCHEMA)


def test_dedup_ingest_over_several_batches(spark):
    base = scratch_path(spark, "dedup_batches")
    sink, source = ServingTable(path=f"{base}/table"), TopicSource(path=f"{base}/topic")
    batches = [
        [("0x1", 5, 1, 10, 0), ("0x2", 6, 1, 11, 1)],
        [("0x1", None, 2, 20, 2), ("0x3", 900, 1, 21, 3)],  # a copy that lost its height
        [("0x2", 6, 3, 5, 4)],  # sent earlier, arrived later
    ]
    for batch in batches:
        _messages(spark, batch).write.mode("append").parquet(f"{base}/topic")
        ingest.drain([ingest.start_dedup_ingest(spark, source, sink, f"{base}/ckpt")])
    expected = [("0x1", 1), ("0x2", 3), ("0x3", 1)]
    assert sorted((r.hash, r.nonce) for r in ingest.earliest_messages(sink.rows(spark)).collect()) == expected
    stored = sink.rows(spark).count()
    ingest.drain([ingest.start_dedup_ingest(spark, source, sink, f"{base}/fresh")])
    assert sink.rows(spark).count() == stored
    assert sorted((r.hash, r.nonce) for r in ingest.earliest_messages(sink.rows(spark)).collect()) == expected


def test_new_checkpoint_keeps_stored_rows(spark):
    base = scratch_path(spark, "two_checkpoints")
    sink = ServingTable(path=f"{base}/table")
    for i in range(2):
        _messages(spark, [(f"0x{i}{j}", j, 1, j, j) for j in range(3)]).write.parquet(f"{base}/topic{i}")
        ingest.ingest(spark, TopicSource(path=f"{base}/topic{i}"), "transactions", sink, f"{base}/ckpt{i}")
    assert sink.rows(spark).count() == 6


def test_watermarked_windows_come_once(spark, sf001):
    got = jobs.watermarked_hourly_fees_stream(spark, sf001).collect()
    starts = [r.window_start for r in got]
    assert len(starts) == len(set(starts))


def test_bounded_join_pairs_messages(spark, sf001):
    near = timedelta(hours=1)
    blocks = {}
    for r in decoded(spark, sf001, "blocks").where("hash is not null").collect():
        blocks.setdefault(r.hash.lower(), []).append(r)
    expected = []
    for t in decoded(spark, sf001, "transactions").where("block_hash is not null").collect():
        for b in blocks.get(t.block_hash.lower(), []):
            if abs(t.msg_timestamp - b.msg_timestamp) <= near:
                known = None not in (t.gas_price, b.base_fee_per_gas, t.receipt_gas_used)
                tip = (t.gas_price - b.base_fee_per_gas) * t.receipt_gas_used if known else None
                expected.append((
                    t.msg_partition, t.msg_offset, b.msg_partition, b.msg_offset, t.hash and t.hash.lower(), b.hash.lower(), b.number,
                    b.miner and b.miner.lower(), b.base_fee_per_gas, tip,
                ))
    assert expected
    assert not diff(rows(jobs.stream_join_with_time_bound(spark, sf001)), expected)
