-- Average priority tip per position-in-block bucket.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT ON (lower(hash)) lower(hash) AS bh, base_fee_per_gas FROM chain_blocks),
j AS (SELECT t.transaction_index, t.gas_price, b.base_fee_per_gas FROM t JOIN b ON lower(t.block_hash) = b.bh
      WHERE t.gas_price IS NOT NULL AND b.base_fee_per_gas IS NOT NULL)
SELECT CAST(least(floor(transaction_index / 10), 20) AS BIGINT) AS bucket, count(*) AS tx_count,
       avg((gas_price - base_fee_per_gas) / 1e9) AS avg_tip_gwei,
       count(*) FILTER (WHERE gas_price < base_fee_per_gas) AS negative_tip_count
FROM j GROUP BY 1
