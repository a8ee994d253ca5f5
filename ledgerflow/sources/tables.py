"""Typed ledger tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``chain_txs``, ``chain_blocks``, ...) from folder ``root``."""
    session.prepare(spark)
    return spark.read.parquet(table_path(root, name))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_txs")


def blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_blocks")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")
