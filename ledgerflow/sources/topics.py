"""Topic sources: Kafka, or Parquet folders holding Kafka records.

Both deliver the Kafka record layout (key, value, topic, partition, offset,
timestamp, timestampType). The Parquet form is the offline stand-in for a
broker: a folder (or file) of records, read by Spark's file stream source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas, session


@dataclass
class TopicSource:
    """Where topic records come from.

    ``servers`` selects Kafka (``kafka.bootstrap.servers``); otherwise ``path``
    names Parquet records. ``options`` are passed to the reader as they are.
    """

    path: str | None = None
    servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def _file_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A single Parquet file is streamed through a glob rooted at its folder."""
    if session.is_directory(spark, path):
        return path, {}
    parent = path.rsplit("/", 1)[0]
    return path + "*", {"basePath": parent}


def kafka_options(
    source: TopicSource, topic: str | None, batch: bool, max_per_trigger: int | None = None
) -> dict[str, str]:
    """Reader options for Spark's Kafka source: earliest offsets, one topic (or all)."""
    opts = {"kafka.bootstrap.servers": source.servers or "", "startingOffsets": "earliest"}
    if batch:
        opts["endingOffsets"] = "latest"
    if topic:
        opts["subscribe"] = topic
    else:
        opts["subscribePattern"] = ".*"
    if max_per_trigger and not batch:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return {**opts, **source.options}


def read_batch(spark: SparkSession, source: TopicSource, topic: str | None = None) -> DataFrame:
    """Every retained record of ``topic`` (all topics when None), earliest to latest offset."""
    if source.is_kafka:
        return spark.read.format("kafka").options(**kafka_options(source, topic, batch=True)).load()
    df = spark.read.schema(schemas.MESSAGE_SCHEMA).options(**source.options).parquet(source.path)
    return df.where(F.col("topic") == topic) if topic else df


def read_stream(
    spark: SparkSession,
    source: TopicSource,
    topic: str,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``topic``'s records from the earliest offset.

    ``max_per_trigger`` caps each micro-batch: offsets for Kafka, files for
    the Parquet stand-in.
    """
    if source.is_kafka:
        opts = kafka_options(source, topic, batch=False, max_per_trigger=max_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load()
    location, extra = _file_location(spark, source.path)
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA).options(**extra).options(**source.options)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(location).where(F.col("topic") == topic)
