"""Broker and database settings: the options handed to Spark's Kafka and JDBC connectors."""

from ledgerflow.sinks.serving import ServingTable
from ledgerflow.sources.topics import TopicSource, kafka_options


def test_stream_reads_from_earliest_with_a_cap():
    opts = kafka_options(TopicSource(servers="broker:9092"), "transactions", batch=False, max_per_trigger=50)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092", "startingOffsets": "earliest",
        "subscribe": "transactions", "maxOffsetsPerTrigger": "50",
    }


def test_batch_reads_whole_retained_history():
    opts = kafka_options(TopicSource(servers="broker:9092"), None, batch=True)
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["subscribePattern"] == ".*"


class _Reader:
    """Stands in for a session and records what is read."""

    def __init__(self):
        self.read = self

    def jdbc(self, url, table, **options):
        return url, table, options


def test_jdbc_table_is_read_in_ranges_with_pushdown():
    ranges = {"column": "block_number", "lowerBound": 0, "upperBound": 100, "numPartitions": 4}
    table = ServingTable(
        jdbc_url="jdbc:mysql://db:3306/ledger", table="transactions", properties={"user": "reader"}, read_ranges=ranges
    )
    url, name, options = table.read(_Reader())
    assert (url, name) == ("jdbc:mysql://db:3306/ledger", "transactions")
    assert options == {"properties": {"user": "reader"}, **ranges}
