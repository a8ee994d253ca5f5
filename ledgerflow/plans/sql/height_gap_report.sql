-- Missing height ranges between consecutive exported heights (gaps up to 1,000).
WITH h AS (SELECT DISTINCT number FROM chain_blocks WHERE number IS NOT NULL),
p AS (SELECT number AS a, lead(number) OVER (ORDER BY number) AS b FROM h)
SELECT a + 1 AS first_missing, b - 1 AS last_missing, b - a - 1 AS missing_count
FROM p WHERE b - a > 1 AND b - a <= 1000
