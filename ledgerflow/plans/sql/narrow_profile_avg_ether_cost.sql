-- Daily average fee under 32-bit gas columns, next to the exact (wide) average.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
f AS (
  SELECT date_trunc('day', timezone('UTC', block_timestamp)) AS period,
         CAST(CASE WHEN receipt_gas_used BETWEEN -2147483648 AND 2147483647 THEN receipt_gas_used END AS HUGEINT)
           * CASE WHEN gas_price BETWEEN -2147483648 AND 2147483647 THEN gas_price END AS fee,
         CAST(receipt_gas_used AS HUGEINT) * gas_price AS wide_fee
  FROM t)
SELECT period, count(*) AS tx_count, count(fee) AS priced_count,
       CAST(sum(fee) AS DECIMAL(38,0)) AS total_fee_wei,
       CASE WHEN count(fee) > 0 THEN round(CAST(sum(fee) AS DOUBLE) / count(fee) / 1e18, 9) END AS avg_fee_ether,
       CASE WHEN count(wide_fee) > 0 THEN round(CAST(sum(wide_fee) AS DOUBLE) / count(wide_fee) / 1e18, 9) END AS wide_avg_fee_ether
FROM f GROUP BY 1
