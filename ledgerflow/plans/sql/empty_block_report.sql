-- Empty blocks per miner and UTC day.
WITH b AS (SELECT DISTINCT * FROM chain_blocks)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, lower(miner) AS miner, count(*) AS block_count,
       count(*) FILTER (WHERE transaction_count = 0) AS empty_count,
       CAST(count(*) FILTER (WHERE transaction_count = 0) AS DOUBLE) / count(*) AS empty_share
FROM b GROUP BY 1, 2
