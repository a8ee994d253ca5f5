"""Input preparation shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import addr


def unique_transactions(txs: DataFrame) -> DataFrame:
    """One row per (hash, block_hash): such rows are copies, so any one is kept.

    Because copies agree in every column, a row filter gives the same answer
    before or after this step; plans filter first so the predicate reaches
    the Parquet scan and fewer rows are shuffled.
    """
    return txs.dropDuplicates(["hash", "block_hash"])


def unique_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash (rows with the same hash are copies)."""
    return blocks.dropDuplicates(["hash"])


def blocks_by_lower_hash(blocks: DataFrame) -> DataFrame:
    """One row per lower-cased block hash, with ``hash`` lower-cased."""
    return blocks.withColumn("hash", addr("hash")).dropDuplicates(["hash"])


def with_block(txs: DataFrame, blocks: DataFrame, how: str = "inner", cols: list[str] | None = None) -> DataFrame:
    """Attach block columns (prefixed ``b_``) to transactions by case-insensitive block hash.

    Block hashes are unique, so each key matches at most a block's worth of
    transactions; Spark picks the join strategy from runtime sizes.
    """
    cols = cols or ["number", "timestamp", "miner", "base_fee_per_gas"]
    b = blocks_by_lower_hash(blocks).select(
        F.col("hash").alias("_bh"), *[F.col(c).alias(f"b_{c}") for c in cols]
    )
    return txs.withColumn("_bh", addr("block_hash")).join(b, on="_bh", how=how)
