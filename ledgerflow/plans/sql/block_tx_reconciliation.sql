-- Blocks whose stated transaction count or gas disagrees with their exported rows.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT * FROM chain_blocks),
f AS (SELECT lower(block_hash) AS bh, count(*) AS found_count, sum(receipt_gas_used) AS found_gas FROM t GROUP BY 1),
ix AS (SELECT DISTINCT lower(block_hash) AS bh, transaction_index FROM t),
pr AS (SELECT lower(b.hash) AS bh, count(*) AS present FROM b JOIN ix ON ix.bh = lower(b.hash)
       WHERE ix.transaction_index >= 0 AND ix.transaction_index < b.transaction_count GROUP BY 1),
j AS (SELECT lower(b.hash) AS block_hash, b.number, b.transaction_count AS stated_count,
             coalesce(f.found_count, 0) AS found_count, b.gas_used AS stated_gas_used,
             CAST(coalesce(f.found_gas, 0) AS BIGINT) AS found_gas_used,
             b.transaction_count - coalesce(pr.present, 0) AS missing_indexes
      FROM b LEFT JOIN f ON f.bh = lower(b.hash) LEFT JOIN pr ON pr.bh = lower(b.hash))
SELECT * FROM j
WHERE stated_count IS NULL OR stated_gas_used IS NULL OR stated_count <> found_count OR stated_gas_used <> found_gas_used
