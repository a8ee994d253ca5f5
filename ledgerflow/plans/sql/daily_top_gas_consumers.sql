-- The ten recipients using the most gas per UTC day, with their share.
WITH t AS (SELECT DISTINCT * FROM chain_txs WHERE to_address IS NOT NULL),
p AS (SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, lower(to_address) AS to_address,
             CAST(sum(receipt_gas_used) AS BIGINT) AS gas_used FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY gas_used DESC NULLS LAST, to_address) AS INTEGER) AS rank,
             sum(gas_used) OVER (PARTITION BY day) AS day_gas FROM p)
SELECT day, rank, to_address, gas_used, CAST(gas_used AS DOUBLE) / day_gas AS share FROM r WHERE rank <= 10
