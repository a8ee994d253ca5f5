"""Topic ingest: decode JSON messages and append them to serving tables.

Each query reads its topic from the earliest offset, decodes each payload
onto the table's columns, and hands every micro-batch to the table writer on
a processing-time trigger (2 s by default). Each query has its own
checkpoint, so a restart resumes from the stored offsets; Parquet tables
overwrite a retried batch's rows, so a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.functions import codec
from ledgerflow.functions.columns import addr
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.plans.topics import MESSAGE_META, split_quarantine
from ledgerflow.sinks.serving import ServingTable, streaming_query_id
from ledgerflow.sources.topics import TopicSource, read_stream
from ledgerflow.streaming.runner import drain, run_together

TOPIC_OF = {"transactions": "transactions", "blocks": "blocks"}


def decoded_stream(
    spark: SparkSession, source: TopicSource, table: str, topic: str | None = None, keep: list[str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``table`` rows decoded from ``topic`` (default: the table's own topic)."""
    raw = read_stream(spark, source, topic or TOPIC_OF[table], max_per_trigger=max_per_trigger)
    return codec.decode(raw, table, keep=keep)


def start_ingest(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    sink: ServingTable,
    checkpoint: str,
    trigger_seconds: float = 2.0,
    topic: str | None = None,
    query_name: str | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending decoded ``table`` rows from its topic to ``sink``."""
    rows = decoded_stream(spark, source, table, topic, max_per_trigger=max_per_trigger)
    writer = (
        rows.writeStream.foreachBatch(lambda df, batch_id: sink.write_batch(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def ingest(spark: SparkSession, source: TopicSource, table: str, sink: ServingTable, checkpoint: str, **kw) -> None:
    """Ingest everything currently on the topic, then stop (the checkpoint keeps the position)."""
    drain([start_ingest(spark, source, table, sink, checkpoint, **kw)])


def ingest_both(
    spark: SparkSession,
    source: TopicSource,
    tx_sink: ServingTable,
    block_sink: ServingTable,
    checkpoint_root: str,
    trigger_seconds: float = 2.0,
    topics: dict[str, str] = TOPIC_OF,
    max_per_trigger: int | None = None,
    until_stopped: bool = False,
) -> None:
    """Ingest both topics as two concurrent queries; a failure of either stops both.

    ``topics`` names each table's topic. ``until_stopped`` keeps the queries running;
    otherwise they end with what the topics hold now.
    """
    queries = [
        start_ingest(
            spark, source, table, sink, f"{checkpoint_root}/{table}", trigger_seconds,
            topic=topics[table], max_per_trigger=max_per_trigger,
        )
        for table, sink in (("transactions", tx_sink), ("blocks", block_sink))
    ]
    if until_stopped:
        run_together(spark, queries)
    else:
        drain(queries)


def landed(spark: SparkSession, tx_sink: ServingTable, block_sink: ServingTable) -> DataFrame:
    """One row per serving table: rows, distinct hashes, rows that could not be read, and the span of event times."""
    reports = []
    for table, sink, time in (("transactions", tx_sink, "block_timestamp"), ("blocks", block_sink, "timestamp")):
        rows = sink.rows(spark, schemas.schema_for(table))
        unreadable = F.coalesce(*[F.col(c).cast("string") for c in rows.columns]).isNull()
        reports.append(rows.agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count"), F.countDistinct(addr("hash")).alias("hash_count"),
            F.count_if(unreadable).alias("unreadable_count"), F.min(time).alias("first_event_at"), F.max(time).alias("last_event_at"),
        ))
    return reports[0].unionByName(reports[1])


def hash_counts(table: DataFrame) -> DataFrame:
    """Rows per decoded hash value in a serving table (NULL hash is one group)."""
    return table.groupBy("hash").agg(F.count(F.lit(1)).alias("row_count"))


MESSAGE_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]


def _identified(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_k1", addr("hash")).withColumn("_k2", addr("block_hash"))


def earliest_messages(stored: DataFrame) -> DataFrame:
    """A deduplicated ingest's table with the earliest message of each transaction only.

    A message that was sent earlier can arrive in a later micro-batch; it is then
    stored besides the first arrival, and takes its place here.
    """
    return first_per_key(_identified(stored), ["_k1", "_k2"], MESSAGE_ORDER).select(*schemas.TRANSACTION_COLUMNS)


def _dedup_batch(sink: ServingTable, spark: SparkSession):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _identified(batch.where(F.col("hash").isNotNull() & F.col("block_hash").isNotNull()))
        fresh = first_per_key(rows, ["_k1", "_k2"], MESSAGE_ORDER)
        if _exists(spark, sink):
            stored = sink.read(spark)
            if not sink.is_jdbc:
                # A retried batch replaces its own earlier attempt, so compare with all others.
                own = (F.col("query_id") == streaming_query_id(batch.sparkSession)) & (F.col("batch_id") == batch_id)
                stored = stored.where(~own)
            stored = _identified(stored).groupBy("_k1", "_k2").agg(F.min(F.struct(*MESSAGE_ORDER)).alias("_first"))
            known = stored["_first"] <= F.struct(*[fresh[c] for c in MESSAGE_ORDER])
            same = (fresh["_k1"] == stored["_k1"]) & (fresh["_k2"] == stored["_k2"])
            fresh = fresh.join(stored, same & known, "left_anti")
        # Overwriting a partition of the table that is read needs the rows fixed first.
        sink.write_batch(fresh.drop("_k1", "_k2").checkpoint(), batch_id)

    return write


def _exists(spark: SparkSession, sink: ServingTable) -> bool:
    if sink.is_jdbc:
        return True
    from ledgerflow import session

    return session.path_exists(spark, sink.path)


def start_dedup_ingest(
    spark: SparkSession, source: TopicSource, sink: ServingTable, checkpoint: str, trigger_seconds: float = 2.0,
    topic: str | None = None, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest transactions so each (hash, block_hash) lands once.

    Each micro-batch keeps the earliest message per pair (broker time, then
    partition, then offset) and skips it if the table has the pair from the same or
    an earlier message. Republished messages, retried batches and restarts therefore
    add nothing. Read the table through ``earliest_messages``.
    """
    rows = decoded_stream(spark, source, "transactions", topic, keep=MESSAGE_META, max_per_trigger=max_per_trigger)
    return (
        rows.writeStream.foreachBatch(_dedup_batch(sink, spark))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def start_quarantine_ingest(
    spark: SparkSession,
    source: TopicSource,
    sink: ServingTable,
    quarantine: ServingTable,
    checkpoint: str,
    trigger_seconds: float = 2.0,
) -> StreamingQuery:
    """Ingest transactions; messages missing a required column go to ``quarantine`` with their payload."""
    raw = read_stream(spark, source, "transactions")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        try:
            good, bad = split_quarantine(batch, "transactions")
            sink.write_batch(good, batch_id)
            quarantine.write_batch(bad, batch_id)
        finally:
            batch.unpersist()

    return (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
