-- Per lower-cased address: sent and received counts, first and last activity, ether and fees.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
r AS (
  SELECT lower(from_address) AS address, true AS s, block_timestamp, value,
         CAST(receipt_gas_used AS HUGEINT) * gas_price AS fee FROM t
  UNION ALL
  SELECT lower(to_address), false, block_timestamp, value, NULL FROM t WHERE to_address IS NOT NULL)
SELECT address, count(*) FILTER (WHERE s) AS sent_count, count(*) FILTER (WHERE NOT s) AS received_count,
       min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
       CAST(coalesce(sum(value) FILTER (WHERE s), 0) AS DECIMAL(38,0)) AS sent_wei,
       CAST(coalesce(sum(value) FILTER (WHERE NOT s), 0) AS DECIMAL(38,0)) AS received_wei,
       CAST(coalesce(sum(fee) FILTER (WHERE s), 0) AS DECIMAL(38,0)) AS fee_paid_wei
FROM r WHERE address IS NOT NULL GROUP BY address
