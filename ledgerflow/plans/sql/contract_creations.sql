-- Contract-creating transactions with creator and code size.
WITH t AS (SELECT DISTINCT * FROM chain_txs WHERE to_address IS NULL)
SELECT hash AS tx_hash, block_hash, block_number, block_timestamp, lower(from_address) AS creator,
       lower(receipt_contract_address) AS contract_address,
       CAST(floor((length(input) - 2) / 2) AS BIGINT) AS code_bytes, receipt_status = 1 AS succeeded
FROM t
