-- Addresses first seen each UTC day, those that sent that day, and the running total.
WITH r AS (
  SELECT lower(from_address) AS a, CAST(timezone('UTC', block_timestamp) AS DATE) AS day, true AS s FROM chain_txs
  UNION ALL
  SELECT lower(to_address), CAST(timezone('UTC', block_timestamp) AS DATE), false FROM chain_txs),
p AS (SELECT a, min(day) AS first_day, min(day) FILTER (WHERE s) AS first_sent FROM r WHERE a IS NOT NULL GROUP BY a),
d AS (SELECT first_day AS day, count(*) AS new_addresses, count(*) FILTER (WHERE first_sent = first_day) AS new_senders
      FROM p GROUP BY first_day)
SELECT day, new_addresses, new_senders, CAST(sum(new_addresses) OVER (ORDER BY day) AS BIGINT) AS cumulative_addresses FROM d
