"""Serving tables: append-only or keyed tables behind the dashboards.

A table lives in a Parquet folder or behind JDBC (for example MySQL). The
Parquet form keeps every operation a plain distributed read or write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sinks.jdbc_batches import append_batch

# What marks a stored row's micro-batch.
BATCH_COLUMNS = ["query_id", "batch_id"]


def streaming_query_id(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch runs now; it stays the same for a checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


@dataclass
class ServingTable:
    """A serving table: ``path`` for Parquet, or ``jdbc_url`` + ``table`` for JDBC.

    ``read_ranges`` splits JDBC reads over several connections: ``column``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``, as Spark's JDBC reader
    takes them.
    """

    path: str | None = None
    jdbc_url: str | None = None
    table: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    read_ranges: dict[str, str | int] = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None

    def append(self, df: DataFrame) -> None:
        if self.is_jdbc:
            df.write.mode("append").jdbc(self.jdbc_url, self.table, properties=self.properties)
            return
        writer = df.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` and keep the others (dynamic overwrite)."""
        if self.is_jdbc:
            raise NotImplementedError("partition overwrite needs a Parquet table")
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(
            self.path
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch so that a retried batch replaces its own rows and no others.

        Batch numbers start again with every checkpoint, so Parquet tables keep a
        partition for each streaming query and batch. JDBC tables record the batches that
        have landed, and skip those.
        """
        if self.is_jdbc:
            append_batch(df, self.jdbc_url, self.table, self.properties, streaming_query_id(df.sparkSession), batch_id)
            return
        (
            df.withColumn("query_id", F.lit(streaming_query_id(df.sparkSession)))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*BATCH_COLUMNS).parquet(self.path)
        )

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        if self.is_jdbc:
            return spark.read.jdbc(self.jdbc_url, self.table, properties=self.properties, **self.read_ranges)
        from ledgerflow import session

        if schema is not None and not session.path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path)

    def rows(self, spark: SparkSession, schema=None) -> DataFrame:
        """The table's rows without the micro-batch bookkeeping columns."""
        return self.read(spark, schema).drop(*BATCH_COLUMNS)
