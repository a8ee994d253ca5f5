-- Fees more than 10 median absolute deviations from the day's median (nearest-rank medians).
WITH t AS (SELECT DISTINCT * FROM chain_txs),
f AS (SELECT hash AS tx_hash, block_hash, CAST(timezone('UTC', block_timestamp) AS DATE) AS day,
             CAST(receipt_gas_used AS HUGEINT) * gas_price AS fee
      FROM t WHERE receipt_gas_used IS NOT NULL AND gas_price IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fee) AS pos, count(*) OVER (PARTITION BY day) AS n FROM f),
m AS (SELECT day, max(fee) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS m FROM r GROUP BY day),
d AS (SELECT f.*, m.m, abs(f.fee - m.m) AS dev FROM f JOIN m USING (day)),
dr AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY dev) AS pos, count(*) OVER (PARTITION BY day) AS n FROM d),
mad AS (SELECT day, max(dev) FILTER (WHERE pos = greatest(ceil(0.5 * n), 1)) AS mad FROM dr GROUP BY day)
SELECT tx_hash, block_hash, day, CAST(fee AS DECIMAL(38,0)) AS fee_wei, CAST(m AS DECIMAL(38,0)) AS median_wei,
       CAST(dev AS DOUBLE) / CAST(mad AS DOUBLE) AS score
FROM d JOIN mad USING (day)
WHERE mad <> 0 AND CAST(dev AS DOUBLE) / CAST(mad AS DOUBLE) > 10
