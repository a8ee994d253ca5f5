-- Nearest-rank fee percentiles per UTC day.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
f AS (SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day,
             CAST(CAST(receipt_gas_used AS HUGEINT) * gas_price AS DECIMAL(38,0)) AS fee
      FROM t WHERE receipt_gas_used IS NOT NULL AND gas_price IS NOT NULL),
r AS (SELECT day, fee, row_number() OVER (PARTITION BY day ORDER BY fee) AS pos, count(*) OVER (PARTITION BY day) AS n FROM f)
SELECT day, max(n) AS priced_count,
       max(fee) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS p50_fee_wei,
       max(fee) FILTER (WHERE pos = greatest(ceil(0.9 * n), 1)) AS p90_fee_wei,
       max(fee) FILTER (WHERE pos = greatest(ceil(0.99 * n), 1)) AS p99_fee_wei,
       max(fee) AS max_fee_wei
FROM r GROUP BY day
