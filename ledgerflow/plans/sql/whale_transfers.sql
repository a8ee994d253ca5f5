-- Transfers of at least 1,000 ether.
WITH t AS (SELECT DISTINCT * FROM chain_txs)
SELECT hash AS tx_hash, block_hash, block_timestamp, lower(from_address) AS from_address, lower(to_address) AS to_address,
       value AS value_wei, CAST(value AS DOUBLE) / 1e18 AS value_ether, receipt_status = 1 AS succeeded
FROM t WHERE value >= CAST('1000000000000000000000' AS DECIMAL(38,0))
