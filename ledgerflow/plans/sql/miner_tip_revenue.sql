-- Priority tips and burned base fee per miner and UTC day of the block.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT ON (lower(hash)) lower(hash) AS bh, "timestamp", miner, base_fee_per_gas FROM chain_blocks),
j AS (SELECT t.*, b."timestamp" AS bts, b.miner, b.base_fee_per_gas FROM t JOIN b ON lower(t.block_hash) = b.bh
      WHERE t.gas_price IS NOT NULL AND t.receipt_gas_used IS NOT NULL AND b.base_fee_per_gas IS NOT NULL)
SELECT CAST(timezone('UTC', bts) AS DATE) AS day, lower(miner) AS miner,
       CAST(sum(CAST(greatest(gas_price - base_fee_per_gas, 0) AS HUGEINT) * receipt_gas_used) AS DECIMAL(38,0)) AS tip_wei,
       CAST(sum(CAST(base_fee_per_gas AS HUGEINT) * receipt_gas_used) AS DECIMAL(38,0)) AS burned_wei,
       count(*) AS tx_count
FROM j GROUP BY 1, 2
