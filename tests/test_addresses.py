"""Address plans on small made-up rows."""

import datetime as dt

from ledgerflow import schemas
from ledgerflow.plans import addresses


def tx(**kw):
    row = {c: None for c in schemas.TRANSACTION_COLUMNS}
    row.update(kw)
    return tuple(row[c] for c in schemas.TRANSACTION_COLUMNS)


def test_nonce_replacements(spark):
    # Made-up sender rows: a replaced nonce (two hashes, one with upper-case hex), a plain copy, a single use.
    rows = [
        tx(hash="0xa1", nonce=5, from_address="0xS", gas_price=10),
        tx(hash="0xA2", nonce=5, from_address="0xs", gas_price=30),
        tx(hash="0xa1", nonce=5, from_address="0xS", gas_price=10, block_hash="0xother"),
        tx(hash="0xb1", nonce=6, from_address="0xS", gas_price=10),
    ]
    df = spark.createDataFrame(rows, schemas.transaction_schema())
    out = [r.asDict() for r in addresses.nonce_replacements(df).collect()]
    assert out == [{"from_address": "0xs", "nonce": 5, "hash_count": 2, "hashes": ["0xa1", "0xa2"],
                    "min_gas_price": 10, "max_gas_price": 30}]


def _python_sessions(points, gap):
    out = {}
    for sender in {s for s, _ in points}:
        ts = sorted({t for s, t in points if s == sender})
        sessions, cur = [], [ts[0]]
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > gap:
                sessions.append(cur)
                cur = []
            cur.append(b)
        sessions.append(cur)
        for i, sess in enumerate(sessions, start=1):
            out[(sender, i)] = (sess[0], sess[-1], sum(1 for s, t in points if s == sender and sess[0] <= t <= sess[-1]))
    return out


def test_sessions_span_midnight_and_days(spark):
    start = dt.datetime(2023, 3, 1, 22, 0)
    # Made-up activity: a bot every 20 minutes for three days (one long session across midnights),
    # a sender with a 31-minute gap at midnight, and repeated timestamps.
    rows = [("0xBOT", start + dt.timedelta(minutes=20 * i)) for i in range(216)]
    rows += [("0xgap", dt.datetime(2023, 3, 1, 23, 45)), ("0xgap", dt.datetime(2023, 3, 2, 0, 16)),
             ("0xgap", dt.datetime(2023, 3, 2, 0, 16)), ("0xgap", dt.datetime(2023, 3, 2, 0, 40))]
    txs = spark.createDataFrame(
        [tx(hash=f"0x{i}", block_hash=f"0xb{i}", from_address=s, block_timestamp=t) for i, (s, t) in enumerate(rows)],
        schemas.transaction_schema(),
    )
    got = {(r.from_address, r.session_no): (r.session_start, r.session_end, r.tx_count)
           for r in addresses.sender_sessions(txs).collect()}
    expected = _python_sessions([(s.lower(), t) for s, t in rows], 30 * 60)
    assert got == expected
    assert len([k for k in got if k[0] == "0xbot"]) == 1
