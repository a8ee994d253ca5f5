-- Nearest-rank gas price percentiles per UTC day.
WITH t AS (SELECT DISTINCT * FROM chain_txs WHERE gas_price IS NOT NULL),
r AS (SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, gas_price,
             row_number() OVER (PARTITION BY CAST(timezone('UTC', block_timestamp) AS DATE) ORDER BY gas_price) AS pos,
             count(*) OVER (PARTITION BY CAST(timezone('UTC', block_timestamp) AS DATE)) AS n FROM t)
SELECT day, max(n) AS priced_count,
       max(gas_price) FILTER (WHERE pos = greatest(ceil(0.1 * n), 1)) AS p10_gas_price,
       max(gas_price) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS p50_gas_price,
       max(gas_price) FILTER (WHERE pos = greatest(ceil(0.9 * n), 1)) AS p90_gas_price,
       max(gas_price) FILTER (WHERE pos = greatest(ceil(0.99 * n), 1)) AS p99_gas_price
FROM r GROUP BY day
