"""Run one job from the command line and write its result as Parquet.

    python -m ledgerflow daily_avg_ether_cost /data/ledger /data/out/daily_cost --master "local[*]"
    spark-submit --py-files ledgerflow.zip ledgerflow/__main__.py daily_avg_ether_cost /data/ledger /data/out/daily_cost
"""

from __future__ import annotations

import argparse
import inspect

from ledgerflow import jobs
from ledgerflow.session import build_session


def available_jobs() -> list[str]:
    """Names of the jobs taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a ledgerflow job and write its result.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("root", help="folder holding chain_txs, chain_blocks, topic_messages and export_lines")
    parser.add_argument("output", help="where to write the result (Parquet); must not exist yet")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"ledgerflow-{args.job}")
    getattr(jobs, args.job)(spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
