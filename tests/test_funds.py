"""Traced funds, holding times and rings equal plain walks over the transfers, in order of time."""

import random
from collections import defaultdict, deque
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import permutations

import pytest

from ledgerflow.plans import funds

START = datetime(2023, 3, 1, tzinfo=UTC)
COLUMNS = (
    "hash string, block_hash string, block_timestamp timestamp, block_number long, transaction_index long, "
    "from_address string, to_address string, value decimal(38,0), receipt_status long"
)


@pytest.fixture(scope="module")
def rows():
    """Made-up transfers among a few addresses, one of which takes part in most of them."""
    rng = random.Random(3)
    names = ["Hub"] * 6 + [f"a{i}" for i in range(25)]
    out = []
    for i in range(900):
        to = rng.choice([None, *names]) if rng.random() < 0.05 else rng.choice(names)
        value = rng.choice([None, 0, 1, 7, 10**21, 3 * 10**24])
        row = (f"H{i}", f"b{i // 5}", START + timedelta(seconds=i // 5 * 13), i // 5, i % 5, rng.choice(names), to, value, rng.choice([1, 1, 1, 0, None]))
        out.append(row)
        if rng.random() < 0.1:  # the same transaction again, in a later block or as a repeated row
            out.append(row if rng.random() < 0.5 else (row[0].lower(), "z", row[2] + timedelta(hours=1), *row[3:]))
    return out


def plain_transfers(rows):
    order = sorted((r for r in rows if r[7] and r[8] == 1 and r[6]), key=lambda r: (r[2], r[3], r[4], r[0].lower(), r[1]))
    seen, out = set(), []
    for tx, _, time, _, _, sender, receiver, value, _ in order:
        if tx.lower() not in seen:
            seen.add(tx.lower())
            out.append((tx.lower(), time, sender.lower(), receiver.lower(), value))
    return out


def frame(spark, rows):
    shuffled = [(*r[:7], None if r[7] is None else Decimal(r[7]), r[8]) for r in rows]
    random.Random(1).shuffle(shuffled)
    return spark.createDataFrame(shuffled, COLUMNS).repartition(4)


@pytest.mark.parametrize("sources", [None, ["A3", "a4"], ["nobody"]])
def test_trace_funds_forward(spark, rows, sources):
    moved = plain_transfers(rows)
    start = {s.lower() for s in sources} if sources else {"hub"}
    reached = {s: (0, None, None, None) for s in start}
    for tx, time, sender, receiver, _ in moved:
        if sender in reached and receiver not in reached:
            reached[receiver] = (reached[sender][0] + 1, time.replace(tzinfo=None), tx, sender)
    out = funds.trace_funds_forward(frame(spark, rows), sources).collect()
    found = {r.address: (r.hops, r.reached_at and datetime.fromtimestamp(r.reached_at.timestamp(), UTC).replace(tzinfo=None), r.tx_hash, r.via_address) for r in out}
    assert found == reached and len(out) == len(found)


def test_long_path_with_a_late_shortcut(spark):
    """A chain of 30 hops, one of whose addresses is reached earlier by a longer way."""
    path = [(f"t{i}", "b", START + timedelta(seconds=i), i, 0, f"n{i}", f"n{i + 1}", 5, 1) for i in range(30)]
    late = [("s", "b", START + timedelta(hours=1), 99, 0, "n0", "n20", 5, 1)]
    out = {r.address: r.hops for r in funds.trace_funds_forward(frame(spark, path + late), ["n0"]).collect()}
    assert out == {f"n{i}": i for i in range(31)}


def test_ether_holding_time(spark, rows):
    queues, sent, matched, waited = defaultdict(deque), defaultdict(int), defaultdict(int), defaultdict(float)
    addresses = set()
    for _, time, sender, receiver, value in plain_transfers(rows):
        if sender == receiver:
            continue
        addresses |= {sender, receiver}
        sent[sender] += int(value)
        left = int(value)
        while left and queues[sender]:
            lot = queues[sender][0]
            part = min(left, lot[0])
            matched[sender] += part
            waited[sender] += part * (time - lot[1]).total_seconds()
            left -= part
            lot[0] -= part
            if not lot[0]:
                queues[sender].popleft()
        queues[receiver].append([int(value), time])
    out = funds.ether_holding_time(frame(spark, rows)).collect()
    assert {r.address for r in out} == addresses and len(out) == len(addresses)
    for r in out:
        assert (r.sent_wei, r.matched_wei, r.held_wei) == (sent[r.address], matched[r.address], sum(n for n, _ in queues[r.address]))
        if matched[r.address]:
            assert r.avg_holding_seconds == pytest.approx(waited[r.address] / matched[r.address], rel=1e-6, abs=1e-3)
        else:
            assert r.avg_holding_seconds is None


def test_circular_transfers(spark, rows):
    links = defaultdict(list)
    for _, time, sender, receiver, value in plain_transfers(rows):
        links[sender, receiver].append((int(value), time))
    expected = {}
    for ring in permutations(sorted({a for pair in links for a in pair}), 3):
        parts = [links.get((ring[i], ring[(i + 1) % 3])) for i in range(3)]
        if ring[0] == min(ring) and all(parts):
            times = [t.timestamp() for p in parts for _, t in p]
            expected[ring] = (len(times), min(sum(v for v, _ in p) for p in parts), min(times), max(times))
    out = funds.circular_transfers(frame(spark, rows)).collect()
    found = {(r.address_a, r.address_b, r.address_c): (r.transfer_count, r.ring_wei, r.first_at.timestamp(), r.last_at.timestamp()) for r in out}
    assert len(expected) > 100 and found == expected and len(out) == len(found)


def test_no_transfers(spark, rows):
    none = frame(spark, rows).limit(0)
    for job in (funds.trace_funds_forward, funds.ether_holding_time, funds.circular_transfers):
        assert job(none).count() == 0
