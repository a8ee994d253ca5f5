-- Block metrics per UTC day over distinct blocks.
WITH b AS (SELECT DISTINCT * FROM chain_blocks)
SELECT date_trunc('day', timezone('UTC', "timestamp")) AS period, count(*) AS block_count,
       CAST(sum(transaction_count) AS BIGINT) AS tx_count, avg(size) AS avg_size,
       CASE WHEN sum(gas_limit) FILTER (WHERE gas_used IS NOT NULL) <> 0
            THEN CAST(sum(gas_used) FILTER (WHERE gas_limit IS NOT NULL) AS DOUBLE)
                 / sum(gas_limit) FILTER (WHERE gas_used IS NOT NULL) END AS gas_utilization,
       avg(base_fee_per_gas) / 1e9 AS avg_base_fee_gwei, max(difficulty) AS max_difficulty,
       count(DISTINCT lower(miner)) AS miner_count
FROM b GROUP BY 1
