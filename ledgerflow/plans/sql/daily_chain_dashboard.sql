-- One row per UTC day with transaction cost, value, failures and block metrics.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT * FROM chain_blocks),
td AS (SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, count(*) AS tx_count,
              count(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS priced,
              sum(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS fee,
              CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value_wei,
              count(*) FILTER (WHERE receipt_status = 0) AS failed_count FROM t GROUP BY 1),
bd AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS block_count,
              sum(gas_used) FILTER (WHERE gas_limit IS NOT NULL) AS u, sum(gas_limit) FILTER (WHERE gas_used IS NOT NULL) AS l,
              avg(base_fee_per_gas) / 1e9 AS avg_base_fee_gwei FROM b GROUP BY 1)
SELECT coalesce(td.day, bd.day) AS day, coalesce(td.tx_count, 0) AS tx_count,
       CASE WHEN td.priced > 0 THEN round(CAST(td.fee AS DOUBLE) / td.priced / 1e18, 9) END AS avg_fee_ether,
       td.total_value_wei, coalesce(td.failed_count, 0) AS failed_count, coalesce(bd.block_count, 0) AS block_count,
       CASE WHEN bd.l <> 0 THEN CAST(bd.u AS DOUBLE) / bd.l END AS gas_utilization, bd.avg_base_fee_gwei
FROM td FULL JOIN bd ON td.day = bd.day
