"""Topic and integrity reports against plain Python over the decoded rows."""

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.functions import codec
from ledgerflow.sources import tables


def decoded_rows(spark, folder, topic):
    msgs = tables.messages(spark, folder).where(F.col("topic") == topic)
    return codec.decode(msgs, topic, keep=["partition", "offset", "timestamp"]).collect()


def test_republished_messages(spark, sf001):
    groups = defaultdict(list)
    for r in tables.messages(spark, sf001).collect():
        groups[(r.topic, r.key, r.value)].append(r.timestamp)
    expected = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = jobs.republished_message_report(spark, sf001).collect()
    assert len(got) == len(expected)
    assert sorted(r.copies for r in got) == sorted(c for c, _, _ in expected.values())
    for r in got:
        assert r.span_s == int((r.last_time - r.first_time).total_seconds())


def test_message_lateness(spark, sf001):
    per = defaultdict(list)
    for topic, col in (("transactions", "block_timestamp"), ("blocks", "timestamp")):
        for r in decoded_rows(spark, sf001, topic):
            if r[col] is not None:
                hour = r[col].replace(minute=0, second=0, microsecond=0)
                per[(topic, hour)].append(int(r.msg_timestamp.timestamp()) - int(r[col].timestamp()))
    got = {(r.topic, r.hour): r for r in jobs.message_lateness_report(spark, sf001).collect()}
    assert set(got) == set(per)
    for k, delays in per.items():
        d = sorted(delays)
        g = got[k]
        assert (g.message_count, g.max_delay_s, g.late_count) == (len(d), max(d), sum(x > 600 for x in d))
        assert g.p50_delay_s == d[math.ceil(0.5 * len(d)) - 1]


def test_stream_export_reconciliation(spark, sf001):
    s = {}
    for r in decoded_rows(spark, sf001, "transactions"):
        if r.hash is not None and r.block_number is not None:
            s.setdefault(r.hash.lower(), []).append(r.block_number)
    e = {}
    for r in tables.transactions(spark, sf001).collect():
        e.setdefault(r.hash.lower(), []).append(r.block_number)
    covered = {n for v in s.values() for n in v} & {n for v in e.values() for n in v}
    s = {h: [n for n in v if n in covered] for h, v in s.items()}
    e = {h: [n for n in v if n in covered] for h, v in e.items()}
    s = {h: min(v) for h, v in s.items() if v}
    e = {h: min(v) for h, v in e.items() if v}
    expected = {h: (n, "stream_only") for h, n in s.items() if h not in e}
    expected.update({h: (n, "export_only") for h, n in e.items() if h not in s})
    got = {r.hash: (r.block_number, r.side) for r in jobs.stream_export_reconciliation(spark, sf001).collect()}
    assert got == expected


def test_upsert_blocks_by_hash(spark, sf001):
    table = {}
    for r in tables.blocks(spark, sf001).collect():
        table[r.hash.lower()] = r.asDict()
    latest = {}
    for r in decoded_rows(spark, sf001, "blocks"):
        if r.hash is None:
            continue
        order = (r.msg_timestamp, r.msg_partition, r.msg_offset)
        h = r.hash.lower()
        if h not in latest or order > latest[h][0]:
            latest[h] = (order, {c: r[c] for c in schemas.BLOCK_COLUMNS})
    for h, (_, row) in latest.items():
        table[h] = dict(row, hash=h)
    got = {r.hash: r.asDict() for r in jobs.upsert_blocks_by_hash(spark, sf001).collect()}
    assert set(got) == set(table)
    for h, row in table.items():
        assert got[h] == dict(row, hash=h)


def test_batch_topic_history(spark, sf001):
    days = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for topic in ("transactions", "blocks"):
        msgs = tables.messages(spark, sf001).where(F.col("topic") == topic).where(F.col("value").isNotNull())
        uniq = msgs.select("value").distinct()
        uniq = uniq.where(codec.is_json_object(codec.payload_text("value")))
        for r in codec.decode(uniq, topic).collect():
            if topic == "transactions" and r.block_timestamp is not None:
                d = days[r.block_timestamp.date()]
                d[0] += 1
                if r.receipt_gas_used is not None and r.gas_price is not None:
                    d[1] += 1
                    d[2] += r.receipt_gas_used * r.gas_price
            if topic == "blocks" and r.timestamp is not None:
                d = days[r.timestamp.date()]
                d[3] += 1
                if r.gas_used is not None and r.gas_limit is not None:
                    d[4] += r.gas_used
                    d[5] += r.gas_limit
    got = {r.day: r for r in jobs.batch_topic_history_metrics(spark, sf001).collect()}
    assert set(got) == set(days)
    for day, (n, priced, fee, blocks, used, limit) in days.items():
        g = got[day]
        assert g.tx_count == n and g.block_count == blocks
        assert g.avg_fee_ether == (round(fee / priced / 1e18, 9) if priced else None)
        assert (g.gas_utilization is None) == (limit == 0)


def test_narrow_type_loss(spark, sf001):
    got = {(r.table_name, r.column_name): (r.non_null, r.lost) for r in jobs.narrow_type_loss_report(spark, sf001).collect()}
    for name, cols, df in (
        ("chain_txs", ["nonce", "transaction_index", "gas", "gas_price", "receipt_cumulative_gas_used",
                       "receipt_gas_used", "receipt_status"], tables.transactions(spark, sf001)),
        ("chain_blocks", ["number", "difficulty", "total_difficulty", "size", "gas_limit", "gas_used",
                          "transaction_count", "base_fee_per_gas"], tables.blocks(spark, sf001)),
    ):
        rows = df.collect()
        for c in cols:
            vals = [int(r[c]) for r in rows if r[c] is not None]
            assert got[(name, c)] == (len(vals), sum(not (-(2**31) <= v < 2**31) for v in vals))
        if name == "chain_txs":
            vals = [int(r.value) for r in rows if r.value is not None]
            assert got[(name, "value")] == (len(vals), sum(int(float(v)) != v for v in vals))
    assert len(got) == 16


def test_connected_components_on_real_edges(spark, sf001):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in tables.transactions(spark, sf001).where("to_address IS NOT NULL").collect():
        a, b = find(r.from_address.lower()), find(r.to_address.lower())
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in list(parent)}
    size = Counter(comp.values())
    got = {r.address: (r.component, r.component_size) for r in jobs.address_connected_components(spark, sf001).collect()}
    assert got == {v: (c, size[c]) for v, c in comp.items()}


def test_block_stream_export_diff(spark, sf001):
    stream = {}
    for r in decoded_rows(spark, sf001, "blocks"):
        if r.hash is None:
            continue
        order = (r.msg_timestamp, r.msg_partition, r.msg_offset)
        h = r.hash.lower()
        if h not in stream or order > stream[h][0]:
            stream[h] = (order, r)
    stream = {h: v[1] for h, v in stream.items()}
    export = {}
    for r in tables.blocks(spark, sf001).collect():
        export.setdefault(r.hash.lower(), r)
    covered = {r.number for r in stream.values()} & {r.number for r in export.values()}
    others = [c for c in schemas.BLOCK_COLUMNS if c != "hash"]
    expected = set()
    for h in set(stream) | set(export):
        if h in stream and h in export:
            expected |= {(h, c, "both") for c in others if stream[h][c] != export[h][c]}
        elif h in stream and stream[h].number in covered:
            expected.add((h, None, "stream_only"))
        elif h in export and export[h].number in covered:
            expected.add((h, None, "export_only"))
    got = {(r.hash, r.column_name, r.side) for r in jobs.block_stream_export_diff(spark, sf001).collect()}
    assert got == expected


def test_quarantine_matches_python(spark, sf001):
    expected = {}
    for r in tables.messages(spark, sf001).where(F.col("topic") == "transactions").collect():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected[(r.partition, r.offset)] = "unparsable"
            continue
        kinds = {"string": str, "bigint": int, "timestamp": str}
        types = dict(schemas.TRANSACTION_FIELDS)
        missing = [c for c in schemas.TRANSACTION_REQUIRED
                   if not isinstance(obj.get(c), kinds[types[c]]) or isinstance(obj.get(c), bool)]
        if missing:
            expected[(r.partition, r.offset)] = ",".join(missing)
    got = {(r.partition, r.offset): r.reason for r in jobs.decode_with_quarantine(spark, sf001).collect()}
    assert got == expected
