-- Each miner's share of the day's blocks, with a dense rank.
WITH b AS (SELECT DISTINCT ON (lower(hash)) * FROM chain_blocks WHERE miner IS NOT NULL),
p AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, lower(miner) AS miner, count(*) AS block_count FROM b GROUP BY 1, 2)
SELECT day, miner, block_count, CAST(block_count AS DOUBLE) / sum(block_count) OVER (PARTITION BY day) AS share,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY block_count DESC) AS INTEGER) AS rank
FROM p
