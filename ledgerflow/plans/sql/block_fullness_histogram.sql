-- Blocks per UTC day and 5% fullness bucket.
WITH b AS (SELECT DISTINCT * FROM chain_blocks WHERE gas_used IS NOT NULL AND gas_limit IS NOT NULL AND gas_limit > 0)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(least(floor(gas_used * 100 / gas_limit / 5) * 5, 100) AS BIGINT) AS fullness_pct,
       count(*) AS block_count, CAST(sum(transaction_count) AS BIGINT) AS tx_count
FROM b GROUP BY 1, 2
