-- Block production concentration per UTC day: Herfindahl index and Nakamoto coefficient.
WITH b AS (SELECT DISTINCT ON (lower(hash)) * FROM chain_blocks WHERE miner IS NOT NULL),
p AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, lower(miner) AS miner, count(*) AS n FROM b GROUP BY 1, 2),
s AS (SELECT *, sum(n) OVER (PARTITION BY day) AS total,
             sum(n) OVER (PARTITION BY day ORDER BY n DESC, miner ROWS UNBOUNDED PRECEDING) AS cum FROM p)
SELECT day, max(total) AS block_count, count(*) AS miner_count, max(n) / max(total) AS top_miner_share,
       sum((n / total) * (n / total)) AS hhi, count(*) FILTER (WHERE cum * 2 <= total) + 1 AS nakamoto
FROM s GROUP BY day
