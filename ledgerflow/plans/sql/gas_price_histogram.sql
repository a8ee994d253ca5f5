-- Gas prices per UTC day in one-gwei buckets, capped at 500.
WITH t AS (SELECT DISTINCT * FROM chain_txs)
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day,
       CAST(least(floor(gas_price / 1e9), 500) AS BIGINT) AS bucket_gwei,
       count(*) AS tx_count, CAST(coalesce(sum(receipt_gas_used), 0) AS BIGINT) AS gas_used
FROM t WHERE gas_price IS NOT NULL GROUP BY 1, 2
