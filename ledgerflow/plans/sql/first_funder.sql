-- The first successful value transfer into each recipient.
WITH r AS (SELECT lower(to_address) AS address, lower(from_address) AS funder, block_timestamp AS funded_at,
                  value AS amount_wei, lower(hash) AS tx_hash, block_number, transaction_index, lower(block_hash) AS bh
           FROM chain_txs WHERE receipt_status = 1 AND value > 0 AND to_address IS NOT NULL)
SELECT address, funder, funded_at, amount_wei, tx_hash FROM r
QUALIFY row_number() OVER (PARTITION BY address ORDER BY funded_at, block_number, transaction_index, tx_hash, bh) = 1
