"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from compare import diff
from ledgerflow import jobs
from ledgerflow.plans import reference_sql

TABLES = ["chain_txs", "chain_blocks", "topic_messages", "export_lines"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(reference_sql.load(name)).fetchall()
    assert [d[0] for d in con.description] == df.columns
    problems = diff([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
