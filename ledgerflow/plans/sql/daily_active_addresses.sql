-- Exact distinct senders, recipients and addresses per UTC day.
WITH r AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, lower(from_address) AS a, 1 AS s, 0 AS rc FROM chain_txs
  UNION ALL
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE), lower(to_address), 0, 1 FROM chain_txs)
SELECT day, count(DISTINCT a) FILTER (WHERE s = 1) AS active_senders,
       count(DISTINCT a) FILTER (WHERE rc = 1) AS active_recipients,
       count(DISTINCT a) AS active_addresses
FROM r WHERE a IS NOT NULL GROUP BY day
