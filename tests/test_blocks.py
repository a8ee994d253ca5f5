"""Block plans on small made-up heights and blocks."""

from ledgerflow import schemas
from ledgerflow.plans import blocks


def block_rows(spark, numbers):
    rows = []
    for i, n in enumerate(numbers):
        row = {c: None for c in schemas.BLOCK_COLUMNS}
        row.update(number=n, hash=f"0x{i:04x}", nonce="0x0")
        rows.append(tuple(row[c] for c in schemas.BLOCK_COLUMNS))
    return spark.createDataFrame(rows, schemas.block_schema())


def _python_gaps(numbers, max_gap):
    hs = sorted(set(numbers))
    return {(a + 1, b - 1, b - a - 1) for a, b in zip(hs, hs[1:]) if 1 < b - a <= max_gap}


def test_height_gaps_across_bucket_edges(spark):
    # Made-up heights: gaps inside a bucket, across bucket edges, across an empty bucket, and a run jump.
    numbers = [5, 6, 9, 99_990, 100_010, 100_011, 100_011, 250_000, 250_900, 400_000, 400_002]
    df = block_rows(spark, numbers)
    got = {tuple(r) for r in blocks.height_gap_report(df, max_gap=1000, bucket_size=100_000).collect()}
    assert got == _python_gaps(numbers, 1000)
    small = {tuple(r) for r in blocks.height_gap_report(df, max_gap=1000, bucket_size=7).collect()}
    assert small == got
