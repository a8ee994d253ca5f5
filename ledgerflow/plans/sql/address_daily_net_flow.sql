-- Per address and UTC day: successful inflow minus outflow, and the running total.
WITH t AS (SELECT DISTINCT * FROM chain_txs WHERE receipt_status = 1),
r AS (SELECT lower(to_address) AS address, CAST(timezone('UTC', block_timestamp) AS DATE) AS day, coalesce(value, 0) AS inflow, 0 AS outflow FROM t
      UNION ALL
      SELECT lower(from_address), CAST(timezone('UTC', block_timestamp) AS DATE), 0, coalesce(value, 0) FROM t),
d AS (SELECT address, day, CAST(sum(inflow) AS DECIMAL(38,0)) AS inflow_wei, CAST(sum(outflow) AS DECIMAL(38,0)) AS outflow_wei
      FROM r WHERE address IS NOT NULL GROUP BY 1, 2)
SELECT address, day, inflow_wei, outflow_wei, CAST(inflow_wei - outflow_wei AS DECIMAL(38,0)) AS net_wei,
       CAST(sum(inflow_wei - outflow_wei) OVER (PARTITION BY address ORDER BY day) AS DECIMAL(38,0)) AS running_net_wei
FROM d
