-- Senders with skipped or repeated nonces over one row per lower-cased hash.
WITH one AS (SELECT lower(hash) AS h, arg_min(nonce, (block_number, block_hash)) AS nonce,
                    arg_min(lower(from_address), (block_number, block_hash)) AS s
             FROM chain_txs GROUP BY 1),
st AS (SELECT s AS from_address, count(*) AS tx_count, min(nonce) AS min_nonce, max(nonce) AS max_nonce,
              count(DISTINCT nonce) AS distinct_nonces FROM one GROUP BY s)
SELECT *, max_nonce - min_nonce + 1 - distinct_nonces AS missing_nonces, tx_count - distinct_nonces AS repeated_nonces
FROM st WHERE max_nonce - min_nonce + 1 - distinct_nonces > 0 OR tx_count - distinct_nonces > 0
