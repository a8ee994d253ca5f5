-- The 100 senders with the largest total fees.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
p AS (SELECT lower(from_address) AS from_address,
             CAST(coalesce(sum(CAST(receipt_gas_used AS HUGEINT) * gas_price), 0) AS DECIMAL(38,0)) AS total_fee_wei,
             count(*) AS tx_count FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_fee_wei DESC, from_address) AS INTEGER) AS rank, from_address, total_fee_wei, tx_count
FROM p QUALIFY rank <= 100
