-- Per UTC hour of block time: block fullness, base fee and average priority tip.
WITH b AS (SELECT DISTINCT ON (lower(hash)) lower(hash) AS bh, * FROM chain_blocks),
bs AS (SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS block_count,
              CASE WHEN sum(gas_limit) FILTER (WHERE gas_used IS NOT NULL) <> 0
                   THEN CAST(sum(gas_used) FILTER (WHERE gas_limit IS NOT NULL) AS DOUBLE)
                        / sum(gas_limit) FILTER (WHERE gas_used IS NOT NULL) END AS gas_utilization,
              avg(base_fee_per_gas) / 1e9 AS avg_base_fee_gwei FROM b GROUP BY 1),
t AS (SELECT DISTINCT * FROM chain_txs),
ts AS (SELECT date_trunc('hour', timezone('UTC', b."timestamp")) AS hour, count(*) AS priced_tx_count,
              avg((t.gas_price - b.base_fee_per_gas) / 1e9) AS avg_tip_gwei
       FROM t JOIN b ON lower(t.block_hash) = b.bh
       WHERE t.gas_price IS NOT NULL AND b.base_fee_per_gas IS NOT NULL GROUP BY 1)
SELECT bs.hour, bs.block_count, bs.gas_utilization, bs.avg_base_fee_gwei,
       coalesce(ts.priced_tx_count, 0) AS priced_tx_count, ts.avg_tip_gwei
FROM bs LEFT JOIN ts USING (hour)
