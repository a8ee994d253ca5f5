-- Receipts whose cumulative gas is not the running sum of gas used in their block.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
e AS (SELECT hash, block_hash, transaction_index, receipt_cumulative_gas_used,
             CAST(sum(coalesce(receipt_gas_used, 0)) OVER (PARTITION BY block_hash ORDER BY transaction_index
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS expected FROM t)
SELECT hash AS tx_hash, block_hash, transaction_index, receipt_cumulative_gas_used AS stated, expected
FROM e WHERE receipt_cumulative_gas_used IS NULL OR receipt_cumulative_gas_used <> expected
