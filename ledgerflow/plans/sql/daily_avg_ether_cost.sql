-- Average fee per transaction per UTC day, over distinct (hash, block_hash) rows.
WITH t AS (SELECT DISTINCT * FROM chain_txs)
SELECT date_trunc('day', timezone('UTC', block_timestamp)) AS period,
       count(*) AS tx_count,
       count(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS priced_count,
       CAST(sum(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS DECIMAL(38,0)) AS total_fee_wei,
       CASE WHEN count(CAST(receipt_gas_used AS HUGEINT) * gas_price) > 0
            THEN round(CAST(sum(CAST(receipt_gas_used AS HUGEINT) * gas_price) AS DOUBLE)
                       / count(CAST(receipt_gas_used AS HUGEINT) * gas_price) / 1e18, 9) END AS avg_fee_ether
FROM t GROUP BY 1
