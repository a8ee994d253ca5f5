"""Batches reach a JDBC table once. The connection here only notes statements, so no database runs."""

import re

import pytest

from ledgerflow.sinks import jdbc_batches
from ledgerflow.sinks.serving import ServingTable


class NotedConnection:
    """Keeps tables as row counts, undoes what was not committed, and can fail at a statement or at the commit."""

    def __init__(self):
        self.tables, self.records, self.statements, self.saved, self.fail_at = {}, set(), [], None, None

    def open(self, *_):
        return self

    def setAutoCommit(self, on):
        self.saved = None if on else (dict(self.tables), set(self.records))

    def commit(self):
        if self.fail_at == "commit":
            raise ConnectionError("lost before the commit")
        self.statements.append("commit")
        self.saved = None

    def rollback(self):
        self.tables, self.records = self.saved
        self.statements.append("rollback")

    def close(self):
        self.statements.append("close")

    def getMetaData(self):
        return self

    def getIdentifierQuoteString(self):
        return "`"

    def getTables(self, _catalog, _schema, name, _types):
        return Found(name in self.tables)

    def prepareStatement(self, sql):
        return Statement(self, sql)


class Found:
    def __init__(self, found):
        self.found = found

    def next(self):
        return self.found


class Statement:
    def __init__(self, connection, sql):
        self.connection, self.sql, self.values = connection, sql, {}

    def setString(self, i, value):
        self.values[i] = value

    setLong = setString

    def close(self):
        pass

    def executeQuery(self):
        return Found(tuple(self.values[i] for i in (1, 2, 3)) in self.connection.records)

    def executeUpdate(self):
        own = self.connection
        if own.fail_at and own.fail_at in self.sql:
            raise ConnectionError(self.sql)
        own.statements.append(self.sql)
        verb, name = re.match(r"(CREATE TABLE|DROP TABLE|INSERT INTO) (\w+)", self.sql).groups()
        if verb == "CREATE TABLE":
            own.tables[name] = 0
        elif verb == "DROP TABLE":
            del own.tables[name]
        elif name == jdbc_batches.RECORDS:
            key = tuple(self.values[i] for i in (1, 2, 3))
            assert key not in own.records
            own.records.add(key)
        else:
            own.tables[name] += own.tables[self.sql.split()[-1]]
        return 1


@pytest.fixture
def database(monkeypatch):
    own = NotedConnection()
    monkeypatch.setattr(jdbc_batches, "connect", own.open)
    monkeypatch.setattr(jdbc_batches, "write_staging", lambda df, url, name, properties: own.tables.__setitem__(name, df.count()))
    monkeypatch.setattr(jdbc_batches, "create_table", lambda df, url, name, properties: own.tables.__setitem__(name, 0))
    return own


def test_retried_batch_adds_no_row(spark, database):
    table = ServingTable(jdbc_url="jdbc:x", table="transactions")
    for batch_id, rows in ((0, 3), (0, 3), (1, 4), (0, 3)):
        table.write_batch(spark.range(rows), batch_id)
    assert database.tables == {jdbc_batches.RECORDS: 0, "transactions": 7}


@pytest.mark.parametrize("place", ["commit", "SELECT", f"INSERT INTO {jdbc_batches.RECORDS}"])
def test_failed_attempt_leaves_nothing_and_its_retry_lands(spark, database, place):
    batch = spark.range(5)
    database.fail_at = place
    with pytest.raises(ConnectionError):
        jdbc_batches.append_batch(batch, "jdbc:x", "blocks", {}, "a-query", 7)
    assert database.tables["blocks"] == 0 and not database.records and database.statements[-2:] == ["rollback", "close"]
    database.fail_at = None
    assert jdbc_batches.append_batch(batch, "jdbc:x", "blocks", {}, "a-query", 7)
    assert not jdbc_batches.append_batch(batch, "jdbc:x", "blocks", {}, "a-query", 7)
    assert database.tables == {jdbc_batches.RECORDS: 0, "blocks": 5}


def test_rows_and_record_share_a_transaction(spark, database):
    jdbc_batches.append_batch(spark.range(2), "jdbc:x", "blocks", {}, "q", 1)
    moved = [i for i, s in enumerate(database.statements) if s.startswith("INSERT")]
    assert len(moved) == 2 and database.statements[moved[1] + 1] == "commit"
    assert database.statements[moved[1]] == "INSERT INTO blocks (`id`) SELECT `id` FROM blocks_staging_q"
