"""Token transfers, holdings, rewards and sandwiched calls on small rows made up for these tests."""

from datetime import datetime
from decimal import Decimal

from ledgerflow.plans import events, miners

T = datetime(2023, 3, 1, 12)
A, B, ZERO = ("0x" + c * 40 for c in "ab0")
LOGS = ("log_index long, transaction_hash string, address string, data string, topics array<string>, "
        "block_timestamp timestamp, block_hash string")
BLOCKS = "hash string, parent_hash string, number long, timestamp timestamp, miner string, base_fee_per_gas long"


def word(address):
    return "0x" + "0" * 24 + address[2:]


def number(n):
    return f"0x{n:064x}"


def logs(spark):
    def transfer(i, sender, to, data, *more, block="0xb1"):
        return (i, f"0xT{i}", "0xCC", data, [events.TRANSFER, word(sender), word(to), *more], T, block)

    rows = [
        transfer(0, ZERO, A, number(10**38 - 1)),
        transfer(1, A, B, number(2**64 + 5).upper().replace("0X", "0x")),
        transfer(1, A, B, number(2**64 + 5).upper().replace("0X", "0x")),
        transfer(2, A, A, number(7)),
        transfer(3, A, B, "0x", number(9)),
        transfer(4, A, B, number(10**38)),
        transfer(5, A, B, "0x12"),
        transfer(6, A, B, None),
        transfer(7, A, B, number(3), block="0xlost"),
        (8, "0xT8", "0xCC", "0x", [events.TRANSFER], T, "0xb1"),
        (9, "0xT9", "0xCC", "0x", [], T, "0xb1"),
    ]
    return spark.createDataFrame(rows, LOGS)


def blocks(spark):
    rows = [("0xb0", None, 1, T, "0xM", 10), ("0xB1", "0xb0", 2, T, "0xm", 10), ("0xlost", "0xb0", 2, T, "0xn", 10),
            ("0xb2", "0xb1", 3, T, None, None)]
    return spark.createDataFrame(rows, BLOCKS)


def test_transfers_are_typed_or_quarantined(spark):
    good, bad = events.decode_transfers(logs(spark))
    found = {r.log_index: (r.kind, int(r.amount), r.token_id) for r in good.collect()}
    assert found == {
        0: ("fungible", 10**38 - 1, None), 1: ("fungible", 2**64 + 5, None), 2: ("fungible", 7, None),
        3: ("unique", 1, number(9)), 7: ("fungible", 3, None),
    }
    assert sorted(r.log_index for r in bad.collect()) == [4, 5, 6, 8]


def test_holdings_leave_out_lost_blocks(spark):
    rows = {r.holder: r for r in events.token_holder_balances(logs(spark), blocks(spark)).collect()}
    assert set(rows) == {A, B}
    assert (rows[B].received, rows[B].sent, rows[B].transfer_count) == (2**64 + 5, 0, 1)
    # 10^38 - 1 and 7 more need 39 digits.
    assert (rows[A].received, rows[A].sent, rows[A].transfer_count) == (None, 2**64 + 12, 3)


def test_event_usage_counts_callers_once(spark):
    txs = spark.createDataFrame([("0xt1", "0xS"), ("0xT2", "0xs"), ("0xt9", "0xr")], "hash string, from_address string")
    rows = {r.signature: (r.event_count, r.tx_count, r.caller_count) for r in events.contract_event_usage(logs(spark), txs).collect()}
    assert rows == {events.TRANSFER: (9, 9, 1), None: (1, 1, 1)}


def test_rewards_take_the_price_paid(spark):
    txs = spark.createDataFrame(
        [("0x1", "0xb1", 12, 100), ("0x1", "0xb1", 12, 100), ("0x2", "0xb1", 5, 100), ("0x3", "0xb1", None, 100), ("0x4", "0xlost", 99, 1)],
        "hash string, block_hash string, gas_price long, receipt_gas_used long",
    )
    receipts = spark.createDataFrame([("0x3", "0xB1", 13)], "transaction_hash string, block_hash string, effective_gas_price long")
    schedule = spark.createDataFrame([(2, Decimal(50)), (3, Decimal(20))], "from_number long, reward_wei decimal(38,0)")
    rows = {r.miner: tuple(map(int, r[2:])) for r in miners.miner_reward_history(blocks(spark), txs, receipts, schedule).collect()}
    assert rows == {"0xm": (2, 50, 500, 550), None: (1, 20, 0, 20)}


def test_sandwiches_need_others_between(spark):
    senders = ["x", "v", "w", "v", "X", "x", "v"]
    rows = [(f"0x{i}", i, "0xb", 1, s, "0xc", 1, "0xabcd") for i, s in enumerate(senders)]
    rows += [rows[1], ("0x9", 2, "0xb", 1, "y", "0xc", 0, "0xabcd")]
    txs = spark.createDataFrame(rows, "hash string, transaction_index long, block_hash string, block_number long, "
                                      "from_address string, to_address string, receipt_status long, input string")
    found = {(r.front_tx, r.back_tx): (r.attacker, r.victim_count, r.victim_sender_count) for r in miners.sandwich_candidates(txs).collect()}
    assert found == {("0x0", "0x4"): ("x", 3, 2), ("0x1", "0x3"): ("v", 1, 1), ("0x3", "0x6"): ("v", 2, 1)}
