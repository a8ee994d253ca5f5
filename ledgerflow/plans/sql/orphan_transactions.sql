-- Transactions without an exported block, or with a block height or time that disagrees.
WITH t AS (SELECT DISTINCT * FROM chain_txs),
b AS (SELECT DISTINCT ON (lower(hash)) lower(hash) AS bh, number, "timestamp" FROM chain_blocks),
j AS (SELECT t.hash AS tx_hash, t.block_hash, t.block_number,
             CASE WHEN b.bh IS NULL THEN 'no_block'
                  WHEN t.block_number IS DISTINCT FROM b.number THEN 'height_mismatch'
                  WHEN t.block_timestamp IS DISTINCT FROM b."timestamp" THEN 'time_mismatch' END AS problem
      FROM t LEFT JOIN b ON lower(t.block_hash) = b.bh)
SELECT * FROM j WHERE problem IS NOT NULL
