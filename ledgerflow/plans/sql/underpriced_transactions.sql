-- Transactions priced below their block's base fee.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT ON (lower(hash)) lower(hash) AS bh, base_fee_per_gas FROM chain_blocks)
SELECT t.hash AS tx_hash, t.block_hash, t.gas_price, b.base_fee_per_gas, b.base_fee_per_gas - t.gas_price AS shortfall_wei
FROM t JOIN b ON lower(t.block_hash) = b.bh WHERE t.gas_price < b.base_fee_per_gas
