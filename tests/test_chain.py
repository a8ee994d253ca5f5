"""Chain structure jobs against plain Python walks over the real tables."""

import pytest

from ledgerflow import jobs
from ledgerflow.sources import tables


@pytest.fixture(scope="module")
def chain_truth(spark, sf01):
    blocks = {}
    for r in tables.blocks(spark, sf01).collect():
        blocks.setdefault(r.hash.lower(), r)
    parent = {h: (b.parent_hash or "").lower() for h, b in blocks.items()}
    parent = {h: p for h, p in parent.items() if p in blocks}

    def root(h):
        seen = 0
        while h in parent:
            h = parent[h]
            seen += 1
            assert seen <= len(blocks)
        return h

    runs = {}
    for h in blocks:
        runs.setdefault(root(h), []).append(h)
    canonical = {}
    for members in runs.values():
        tip = min(members, key=lambda h: (-blocks[h].number, blocks[h].timestamp, h))
        depth, h = 0, tip
        while True:
            canonical[h] = depth
            if h not in parent:
                break
            h, depth = parent[h], depth + 1
    return blocks, canonical


def test_canonical_chain(spark, sf01, chain_truth):
    blocks, canonical = chain_truth
    got = {r.hash: (r.canonical, r.depth) for r in jobs.canonical_chain(spark, sf01).collect()}
    assert set(got) == set(blocks)
    for h in blocks:
        assert got[h] == ((True, canonical[h]) if h in canonical else (False, None))


def test_canonical_transactions(spark, sf01, chain_truth):
    _, canonical = chain_truth
    best = {}
    for r in tables.transactions(spark, sf01).collect():
        if r.block_hash.lower() in canonical:
            key = (r.block_number, r.block_hash.lower())
            h = r.hash.lower()
            if h not in best or key < best[h][0]:
                best[h] = (key, r)
    got = {r.hash: r for r in jobs.canonical_transactions(spark, sf01).collect()}
    assert set(got) == set(best)
    for h, (_, r) in best.items():
        assert got[h].block_hash == r.block_hash and got[h].nonce == r.nonce


def test_base_fee_moving_average(spark, sf01, chain_truth):
    blocks, canonical = chain_truth
    by_number = {}
    for h in canonical:
        by_number.setdefault(blocks[h].number, []).append(blocks[h])
    got = {r.hash: r for r in jobs.base_fee_moving_average(spark, sf01).collect()}
    assert set(got) == set(canonical)
    for h in canonical:
        n = blocks[h].number
        window = [b for k in range(n - 99, n + 1) for b in by_number.get(k, [])]
        fees = [b.base_fee_per_gas for b in window if b.base_fee_per_gas is not None]
        assert got[h].window_blocks == len(window)
        if fees:
            assert abs(got[h].ma100_base_fee_gwei - sum(fees) / len(fees) / 1e9) < 1e-9
        else:
            assert got[h].ma100_base_fee_gwei is None


def test_reorged_transactions(spark, sf01, chain_truth):
    blocks, canonical = chain_truth
    rows = {(r.hash.lower(), r.block_hash.lower()) for r in tables.transactions(spark, sf01).collect()}
    in_canon = {}
    for h, b in rows:
        if b in canonical:
            in_canon.setdefault(h, []).append(b)
    expected = {}
    for h, b in rows:
        if b in blocks and b not in canonical:
            c = min(in_canon[h]) if h in in_canon else None
            expected[(h, b)] = (c, blocks[c].number - blocks[b].number if c else None)
    got = {(r.tx_hash, r.loser_block_hash): (r.canonical_block_hash, r.height_delay)
           for r in jobs.reorged_transaction_report(spark, sf01).collect()}
    assert got == expected
