-- Sender sessions split at gaps of more than 30 minutes.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
p AS (SELECT lower(from_address) AS from_address, block_timestamp, count(*) AS n FROM t GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN lag(block_timestamp) OVER w IS NULL
                       OR epoch(block_timestamp) - epoch(lag(block_timestamp) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY from_address ORDER BY block_timestamp)),
s AS (SELECT *, sum(new) OVER (PARTITION BY from_address ORDER BY block_timestamp ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT from_address, CAST(session_no AS INTEGER) AS session_no, min(block_timestamp) AS session_start,
       max(block_timestamp) AS session_end, CAST(sum(n) AS BIGINT) AS tx_count
FROM s GROUP BY 1, 2
