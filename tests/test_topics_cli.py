"""The commands that publish CSV files and ingest topics, over Parquet folders of messages."""

from ledgerflow import topics_cli
from ledgerflow.sources.tables import read_table


def test_options_for_kafka_and_jdbc():
    args = topics_cli.parser().parse_args([
        "ingest", "--servers", "broker:9092", "--jdbc-url", "jdbc:mysql://db/ledger", "--jdbc-property", "user=loader",
        "--jdbc-property", "password=a=b", "--blocks-table", "eth_blocks", "--max-per-trigger", "1000",
    ])
    table = topics_cli.serving_table(args, args.blocks_table)
    assert (table.jdbc_url, table.table) == ("jdbc:mysql://db/ledger", "eth_blocks")
    assert table.properties == {"user": "loader", "password": "a=b"}
    assert args.max_per_trigger == 1000 and not args.available_now
