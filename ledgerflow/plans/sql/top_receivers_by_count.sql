-- The 100 most-called recipients with distinct senders, fees and share of all counted rows.
WITH t AS (SELECT DISTINCT * FROM chain_txs WHERE to_address IS NOT NULL),
p AS (SELECT lower(to_address) AS to_address, count(*) AS tx_count, count(DISTINCT lower(from_address)) AS sender_count,
             CAST(coalesce(sum(CAST(receipt_gas_used AS HUGEINT) * gas_price), 0) AS DECIMAL(38,0)) AS total_fee_wei
      FROM t GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, to_address) AS INTEGER) AS rank, to_address, tx_count, sender_count,
       total_fee_wei, CAST(tx_count AS DOUBLE) / (SELECT count(*) FROM t) AS share
FROM p QUALIFY rank <= 100
