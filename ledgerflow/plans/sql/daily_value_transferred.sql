-- Ether moved per UTC day.
WITH t AS (SELECT DISTINCT * FROM chain_txs)
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, count(*) AS tx_count,
       count(*) FILTER (WHERE value > 0) AS value_tx_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value_wei,
       CAST(coalesce(sum(value) FILTER (WHERE receipt_status = 1), 0) AS DECIMAL(38,0)) AS success_value_wei,
       CAST(coalesce(sum(value), 0) AS DOUBLE) / 1e18 AS total_value_ether
FROM t GROUP BY 1
