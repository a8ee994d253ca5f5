"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything available in every query, then stop them all.

    A failure in any query stops the others and is raised to the caller.
    """
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def run_together(spark: SparkSession, queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait on long-running queries; the first to fail stops the rest and its error is raised."""
    try:
        spark.streams.awaitAnyTermination(int(timeout_s * 1000) if timeout_s else None)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
