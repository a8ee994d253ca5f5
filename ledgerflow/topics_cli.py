"""Feed topics from CSV exports and serving tables from topics.

    python -m ledgerflow.topics_cli publish transactions "/data/csv/transactions*.csv" --servers broker:9092
    python -m ledgerflow.topics_cli ingest --servers broker:9092 --jdbc-url jdbc:mysql://db/ledger \\
        --jdbc-property user=loader --jdbc-property password=...

Without ``--servers`` messages lie in the Parquet folder ``--messages``, and without
``--jdbc-url`` the serving tables are folders below ``--output``.
"""

from __future__ import annotations

import argparse

from ledgerflow.session import build_session, checkpoint_root
from ledgerflow.sinks.serving import ServingTable
from ledgerflow.sinks.topics import TopicSink
from ledgerflow.sources.topics import TopicSource
from ledgerflow.streaming.flow import publish_exports
from ledgerflow.streaming.ingest import ingest_both

TABLES = ("transactions", "blocks")


def serving_table(args: argparse.Namespace, name: str) -> ServingTable:
    if args.jdbc_url:
        return ServingTable(jdbc_url=args.jdbc_url, table=name, properties=dict(args.jdbc_property))
    return ServingTable(path=f"{args.output}/{name}")


def _setting(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="ledgerflow.topics_cli", description="Feed topics and serving tables.")
    shared = argparse.ArgumentParser(add_help=False)
    place = shared.add_mutually_exclusive_group(required=True)
    place.add_argument("--servers", help="Kafka bootstrap servers")
    place.add_argument("--messages", help="Parquet folder of messages, in place of Kafka")
    shared.add_argument("--master", help="Spark master, when not given by spark-submit")
    commands = top.add_subparsers(dest="command", required=True)

    send = commands.add_parser("publish", parents=[shared], help="publish CSV files to a topic")
    send.add_argument("table", choices=TABLES)
    send.add_argument("csv", help="path or glob of the CSV files")
    send.add_argument("--topic", help="the table's name unless given")
    send.add_argument("--header", action="store_true", help="the files start with a header line")

    load = commands.add_parser("ingest", parents=[shared], help="append both topics to their serving tables until stopped")
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--jdbc-url")
    target.add_argument("--output", help="folder of Parquet serving tables")
    load.add_argument("--jdbc-property", type=_setting, action="append", default=[], metavar="NAME=VALUE")
    for table in TABLES:
        load.add_argument(f"--{table}-topic", default=table)
        load.add_argument(f"--{table}-table", default=table)
    load.add_argument("--checkpoint", help="shared folder that keeps the position; below spark.checkpoint.dir unless given")
    load.add_argument("--trigger-seconds", type=float, default=2.0)
    load.add_argument("--max-per-trigger", type=int, help="most messages (Kafka) or files of one micro-batch and topic")
    load.add_argument("--available-now", action="store_true", help="stop after what the topics hold now")
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"ledgerflow-{args.command}")
    if args.command == "publish":
        sink = TopicSink(path=args.messages, servers=args.servers)
        publish_exports(spark, {args.table: args.csv}, sink, {args.table: args.topic or args.table}, args.header)
        return 0
    ingest_both(
        spark, TopicSource(path=args.messages, servers=args.servers),
        serving_table(args, args.transactions_table), serving_table(args, args.blocks_table),
        args.checkpoint or f"{checkpoint_root(spark)}/ledgerflow/live-ingest", args.trigger_seconds,
        {"transactions": args.transactions_topic, "blocks": args.blocks_topic}, args.max_per_trigger,
        until_stopped=not args.available_now,
    )
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
