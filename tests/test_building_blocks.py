"""Pipeline building blocks: scans, codec steps, publishing, appends and triggers."""

from pyspark.sql import functions as F

from compare import diff
from ledgerflow import jobs, schemas
from ledgerflow.sources import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scans_cover_every_non_blank_line(spark, sf001):
    lines = tables.export_lines(spark, sf001).where(F.regexp_replace("line", "\r$", "") != "")
    n_tx = lines.where(F.col("file").startswith("transactions/")).count()
    n_bl = lines.where(F.col("file").startswith("blocks/")).count()
    assert jobs.csv_scan_transactions(spark, sf001).count() == n_tx
    assert jobs.csv_scan_blocks(spark, sf001).count() == n_bl
    assert jobs.csv_scan_blocks(spark, sf001).columns == schemas.BLOCK_COLUMNS
    assert 0 < jobs.csv_scan_file(spark, sf001).count() <= n_tx


def test_encode_decode_flatten(spark, sf001):
    txs = tables.transactions(spark, sf001)
    enc = jobs.encode_transactions(spark, sf001)
    assert enc.count() == txs.count() and enc.columns == ["key", "value"]
    assert jobs.encode_blocks(spark, sf001).count() == tables.blocks(spark, sf001).count()
    msgs = tables.messages(spark, sf001)
    assert jobs.payload_text(spark, sf001).count() == msgs.count()
    dec = jobs.decode_transactions(spark, sf001)
    assert dec.columns == ["transaction"] and dec.count() == msgs.where("topic = 'transactions'").count()
    assert jobs.decode_blocks(spark, sf001).columns == ["block"]
    flat = jobs.flatten_struct(spark, sf001)
    assert flat.columns == schemas.TRANSACTION_COLUMNS
    malformed = jobs.decode_malformed(spark, sf001)
    empty = flat.where(" AND ".join(f"{c} IS NULL" for c in schemas.TRANSACTION_COLUMNS)).count()
    assert malformed.where("topic = 'transactions'").count() <= empty


def test_publishing(spark, sf001):
    txs = tables.transactions(spark, sf001)
    published = jobs.publish_batch(spark, sf001)
    assert not diff(rows(published.select("key", "value")), rows(jobs.encode_transactions(spark, sf001)))
    assert jobs.publish_keyed(spark, sf001).count() == txs.count()
    both = jobs.publish_two_topics(spark, sf001)
    counts = {r.topic: r["count"] for r in both.groupBy("topic").count().collect()}
    assert counts == {"transactions": txs.count(), "blocks": tables.blocks(spark, sf001).count()}


def test_appends_and_streams(spark, sf001):
    flat = rows(jobs.flatten_struct(spark, sf001))
    assert not diff(rows(jobs.jdbc_append_transactions(spark, sf001)), flat)
    assert not diff(rows(jobs.stream_trigger(spark, sf001)), flat)
    assert not diff(rows(jobs.stream_to_jdbc(spark, sf001)), flat)
    msgs = tables.messages(spark, sf001)
    assert jobs.stream_source_transactions(spark, sf001).count() == msgs.where("topic = 'transactions'").count()
    assert jobs.stream_source_blocks(spark, sf001).count() == msgs.where("topic = 'blocks'").count()
    assert jobs.jdbc_append_blocks(spark, sf001).count() == msgs.where("topic = 'blocks'").count()
    landed = {r.table_name: r.rows for r in jobs.stream_two_tables(spark, sf001).collect()}
    assert landed == {"transactions": len(flat), "blocks": msgs.where("topic = 'blocks'").count()}
