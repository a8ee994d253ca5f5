-- Per miner: blocks, joined transactions, value and fees (blocks without transactions kept).
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT * FROM chain_blocks),
j AS (SELECT lower(b.miner) AS miner, b.hash AS bh, t.hash AS th, t.value,
             CAST(t.receipt_gas_used AS HUGEINT) * t.gas_price AS fee
      FROM b LEFT JOIN t ON lower(t.block_hash) = lower(b.hash))
SELECT miner, count(DISTINCT bh) AS block_count, count(th) AS tx_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value_wei,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(38,0)) AS total_fee_wei
FROM j GROUP BY miner
