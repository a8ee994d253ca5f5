"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes a query's result over views named
after the tables (``chain_txs``, ``chain_blocks``, ``export_lines``). The
tests run them next to the Spark plans on the same tables.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("ledgerflow.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("ledgerflow.plans") / "sql" / f"{name}.sql").read_text()
