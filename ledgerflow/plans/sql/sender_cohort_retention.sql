-- Retention of senders k = 0..13 days after their first sending day.
WITH a AS (SELECT DISTINCT lower(from_address) AS s, CAST(timezone('UTC', block_timestamp) AS DATE) AS day
           FROM chain_txs WHERE from_address IS NOT NULL),
c AS (SELECT s, min(day) AS cohort_day FROM a GROUP BY s),
sz AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day),
last AS (SELECT max(CAST(timezone('UTC', block_timestamp) AS DATE)) AS last_day FROM chain_txs),
g AS (SELECT cohort_day, cohort_size, k FROM sz, last, range(0, 14) AS r(k) WHERE k <= last_day - cohort_day),
act AS (SELECT cohort_day, CAST(a.day - c.cohort_day AS BIGINT) AS k, count(*) AS n FROM a JOIN c USING (s) GROUP BY 1, 2)
SELECT g.cohort_day, CAST(g.k AS INTEGER) AS k, g.cohort_size, coalesce(act.n, 0) AS active_senders,
       CAST(coalesce(act.n, 0) AS DOUBLE) / g.cohort_size AS retention
FROM g LEFT JOIN act ON act.cohort_day = g.cohort_day AND act.k = g.k
