-- Calls, distinct callers and targets, failures and gas per function selector.
WITH t AS (SELECT DISTINCT * FROM chain_txs WHERE to_address IS NOT NULL AND length(input) >= 10)
SELECT lower(substr(input, 1, 10)) AS selector, count(*) AS call_count,
       count(DISTINCT lower(from_address)) AS caller_count, count(DISTINCT lower(to_address)) AS target_count,
       count(*) FILTER (WHERE receipt_status = 0) AS failed_count,
       CAST(coalesce(sum(receipt_gas_used), 0) AS BIGINT) AS total_gas_used
FROM t GROUP BY 1
