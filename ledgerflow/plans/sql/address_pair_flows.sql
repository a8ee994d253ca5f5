-- Successful transfers per (sender, recipient) pair with at least 5 of them.
WITH t AS (SELECT DISTINCT * FROM chain_txs)
SELECT lower(from_address) AS from_address, lower(to_address) AS to_address, count(*) AS tx_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value_wei,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM t WHERE to_address IS NOT NULL AND receipt_status = 1
GROUP BY 1, 2 HAVING count(*) >= 5
