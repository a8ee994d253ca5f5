"""Append micro-batches to a JDBC table so that a retried batch adds no row.

All tasks write a batch to a staging table of its own. One transaction then moves its
rows into the table and records the batch, so both happen or neither does. A batch that
is recorded is skipped when a stream delivers it again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

#: Holds one row for each batch that has landed.
RECORDS = "ledgerflow_batches"
_CREATE_RECORDS = (
    f"CREATE TABLE {RECORDS} (table_name VARCHAR(128) NOT NULL, query_id VARCHAR(64) NOT NULL, batch_id BIGINT NOT NULL, "
    "PRIMARY KEY (table_name, query_id, batch_id))"
)


def connect(spark: SparkSession, url: str, properties: dict[str, str]) -> Any:
    """A JDBC connection of the Spark driver, opened with the driver class that ``properties`` may name."""
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, settings)


@contextmanager
def _transaction(connection: Any) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


def _run(connection: Any, sql: str, *values: str | int) -> int:
    """Execute a statement, and return how many rows it changed."""
    statement = connection.prepareStatement(sql)
    try:
        for i, value in enumerate(values, 1):
            (statement.setLong if isinstance(value, int) else statement.setString)(i, value)
        return statement.executeUpdate()
    finally:
        statement.close()


def _has_table(connection: Any, table: str) -> bool:
    names = {table, table.upper(), table.lower()}
    return any(connection.getMetaData().getTables(None, None, name, None).next() for name in names)


def _is_recorded(connection: Any, key: tuple[str, str, int]) -> bool:
    statement = connection.prepareStatement(f"SELECT 1 FROM {RECORDS} WHERE table_name = ? AND query_id = ? AND batch_id = ?")
    try:
        statement.setString(1, key[0])
        statement.setString(2, key[1])
        statement.setLong(3, key[2])
        return statement.executeQuery().next()
    finally:
        statement.close()


def write_staging(df: DataFrame, url: str, staging: str, properties: dict[str, str]) -> None:
    """Write the batch to ``staging``, in place of what an earlier attempt left there."""
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)


def create_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Create ``table`` with the columns of ``df``, without rows."""
    df.limit(0).write.mode("append").jdbc(url, table, properties=properties)


def append_batch(df: DataFrame, url: str, table: str, properties: dict[str, str], query_id: str, batch_id: int) -> bool:
    """Append ``df`` to ``table`` unless this batch of this query is there already; whether it was appended.

    ``url``, ``table`` and ``properties`` are those of Spark's JDBC writer. The table is created if
    it is missing. Two attempts at one batch can't both succeed: the second one's record breaks the key.
    """
    key = table, query_id, batch_id
    staging = f"{table}_staging_{query_id.replace('-', '')[:12]}"
    connection = connect(df.sparkSession, url, properties)
    try:
        if not _has_table(connection, RECORDS):
            _run(connection, _CREATE_RECORDS)
        if _is_recorded(connection, key):
            return False
        if not _has_table(connection, table):
            create_table(df, url, table, properties)
        write_staging(df, url, staging, properties)
        quote = connection.getMetaData().getIdentifierQuoteString()
        columns = ", ".join(f"{quote}{c}{quote}" for c in df.columns)
        with _transaction(connection):
            _run(connection, f"INSERT INTO {RECORDS} VALUES (?, ?, ?)", *key)
            _run(connection, f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        connection.setAutoCommit(True)
        _run(connection, f"DROP TABLE {staging}")
        return True
    finally:
        connection.close()
