"""Approximate aggregates stay within their bounds; models meet their quality floors."""

import math

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans import costs
from ledgerflow.sources import tables


def test_approx_active_addresses_within_five_percent(spark, sf01):
    approx = {r.day: r for r in jobs.approx_daily_active_addresses(spark, sf01).collect()}
    exact = {r.day: r for r in jobs.daily_active_addresses(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for day, e in exact.items():
        a = approx[day]
        for est, true in ((a.est_senders, e.active_senders), (a.est_recipients, e.active_recipients), (a.est_addresses, e.active_addresses)):
            assert abs(est - true) <= 0.05 * true


def test_approx_quantiles_rank_bound(spark, sf01):
    txs = tables.transactions(spark, sf01)
    fees = {}
    for r in costs.priced_rows(txs).select("day", "fee").collect():
        fees.setdefault(r.day, []).append(r.fee)
    for r in jobs.approx_daily_fee_quantiles(spark, sf01).collect():
        vals = sorted(fees[r.day])
        n = len(vals)
        assert r.priced_count == n
        for q, v in ((0.5, r.q50_fee_wei), (0.9, r.q90_fee_wei), (0.99, r.q99_fee_wei)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_heavy_receivers_bounds(spark, sf01):
    txs = tables.transactions(spark, sf01).where(F.col("to_address").isNotNull())
    n = txs.count()
    truth = {r.a: r.c for r in txs.groupBy(F.lower("to_address").alias("a")).agg(F.count("*").alias("c")).collect()}
    got = {r.to_address: r.est_count for r in jobs.approx_heavy_receivers(spark, sf01).collect()}
    assert {a for a, c in truth.items() if c >= 0.01 * n} <= set(got)
    for a, est in got.items():
        assert truth[a] >= 0.005 * n and abs(est - truth[a]) <= 0.001 * n


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_failure_classifier_auc(spark, sf01):
    scored = jobs.tx_failure_classifier(spark, sf01)
    labels = tables.transactions(spark, sf01).select(F.col("hash").alias("tx_hash"), "block_hash", "receipt_status", "block_number").distinct()
    j = scored.join(labels, on=["tx_hash", "block_hash"]).collect()
    assert all(r.block_number % 5 == 0 and 0.0 <= r.p_fail <= 1.0 for r in j)
    pairs = [(r.p_fail, r.receipt_status == 0) for r in j]
    assert sum(y for _, y in pairs) >= 50 and sum(not y for _, y in pairs) >= 50
    assert _auc(pairs) >= 0.70
