-- Failed share and gas burned by failures per UTC day.
WITH t AS (SELECT DISTINCT * FROM chain_txs)
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, count(*) AS tx_count,
       count(receipt_status) AS known_count,
       count(*) FILTER (WHERE receipt_status = 0) AS failed_count,
       CASE WHEN count(receipt_status) > 0
            THEN CAST(count(*) FILTER (WHERE receipt_status = 0) AS DOUBLE) / count(receipt_status) END AS failure_rate,
       CAST(coalesce(sum(receipt_gas_used) FILTER (WHERE receipt_status = 0), 0) AS BIGINT) AS failed_gas_used
FROM t GROUP BY 1
