"""Stored daily summaries answer for any span within the stated error, and only touched days change."""

import math
import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest

from ledgerflow.plans import summaries
from ledgerflow.session import scratch_path
from ledgerflow.sinks.serving import ServingTable

START = datetime(2023, 3, 1, tzinfo=UTC)
COLUMNS = "hash string, block_hash string, block_timestamp timestamp, from_address string, to_address string, receipt_gas_used long, gas_price long"


def transactions(n, seed, first=0):
    """Made-up transactions on five days with a gap between them."""
    rng = random.Random(seed)
    for i in range(first, first + n):
        time = START + timedelta(days=rng.choice([0, 1, 2, 2, 5]), seconds=rng.randint(0, 80_000))
        price = rng.choice([None, 10**12, rng.randint(1, 10**12)])
        yield (f"h{i}", "b", time, f"A{rng.randint(0, 900)}", rng.choice([None, f"a{rng.randint(0, 900)}"]), 30_000_000, price)


def check(rows, report, days):
    by_day = defaultdict(set)
    for row in rows:
        by_day[row[2].date()].add(row)
    assert {r.day for r in report} == set(by_day) and len(report) == len(by_day)
    for r in report:
        span = set().union(*(by_day[r.day - timedelta(days=i)] for i in range(days) if r.day - timedelta(days=i) in by_day))
        fees = sorted(p * g for *_, g, p in span if p is not None)
        active = {a.lower() for row in span for a in row[3:5] if a}
        assert (r.tx_count, r.priced_count) == (len(span), len(fees))
        assert abs(r.est_addresses - len(active)) <= 0.05 * len(active)
        for q, fee in ((0.5, r.q50_fee_wei), (0.9, r.q90_fee_wei)):
            ranks = [i + 1 for i, f in enumerate(fees) if f == fee]
            assert ranks and min(abs(i - math.ceil(q * len(fees))) for i in ranks) <= max(0.01 * len(fees), 0)


@pytest.mark.parametrize("days", [1, 3, 7])
def test_spans_from_stored_summaries(spark, days):
    rows = list(transactions(6000, 1))
    store = ServingTable(path=scratch_path(spark, "test-summaries"), partition_by=["day"])
    summaries.update_summaries(store, spark.createDataFrame(rows + rows[:500], COLUMNS).repartition(4))
    check(rows, summaries.activity_over_days(spark, store, days).collect(), days)


def test_late_rows_change_their_days_only(spark):
    rows = list(transactions(800, 2))
    late = [r for r in transactions(200, 3, first=800) if r[2].date() == date(2023, 3, 2)]
    store = ServingTable(path=scratch_path(spark, "test-summaries"), partition_by=["day"])
    summaries.update_summaries(store, spark.createDataFrame(rows, COLUMNS))
    files = {r.day: set(r.files) for r in _files(spark, store)}
    every = spark.createDataFrame(rows + late, COLUMNS)
    summaries.update_summaries(store, every, spark.createDataFrame(late, COLUMNS))
    changed = {r.day for r in _files(spark, store) if set(r.files) != files[r.day]}
    assert changed == {date(2023, 3, 2)}
    check(rows + late, summaries.activity_over_days(spark, store).collect(), 7)


def _files(spark, store):
    return spark.read.parquet(store.path).selectExpr("day", "_metadata.file_path as file").groupBy("day").agg({"file": "collect_set"}).toDF("day", "files").collect()
