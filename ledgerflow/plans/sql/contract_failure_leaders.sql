-- Highest failure rates among contracts called at least 100 times.
WITH t AS (SELECT DISTINCT * FROM chain_txs
           WHERE to_address IS NOT NULL AND receipt_status IS NOT NULL AND length(input) > 2),
p AS (SELECT lower(to_address) AS to_address, count(*) AS calls, count(*) FILTER (WHERE receipt_status = 0) AS failed
      FROM t GROUP BY 1 HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY CAST(failed AS DOUBLE) / calls DESC, calls DESC, to_address) AS INTEGER) AS rank,
       to_address, calls, failed, CAST(failed AS DOUBLE) / calls AS failure_rate
FROM p QUALIFY rank <= 50
