"""The transfer graph: connected address components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import addr
from ledgerflow.operators import graph
from ledgerflow.plans.common import unique_transactions


def address_connected_components(txs: DataFrame) -> DataFrame:
    """Each address with the smallest address of its connected component and the component's size."""
    edges = txs.where(F.col("to_address").isNotNull()).select(
        addr("from_address").alias("src"), addr("to_address").alias("dst")
    )
    comp = graph.connected_components(edges).withColumnRenamed("vertex", "address")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, on="component").select("address", "component", "component_size")


def address_pagerank(txs: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over the directed transfer graph weighted by transaction counts."""
    edges = (
        unique_transactions(txs).where(F.col("to_address").isNotNull())
        .select(addr("from_address").alias("src"), addr("to_address").alias("dst"), F.lit(1).alias("weight"))
    )
    return graph.pagerank(edges, damping=damping).withColumnRenamed("vertex", "address")
