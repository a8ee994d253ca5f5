-- (sender, nonce) pairs used by more than one distinct transaction hash.
WITH r AS (SELECT DISTINCT lower(from_address) AS from_address, nonce, lower(hash) AS hash, gas_price FROM chain_txs)
SELECT from_address, nonce, count(DISTINCT hash) AS hash_count, list_sort(list(DISTINCT hash)) AS hashes,
       min(gas_price) AS min_gas_price, max(gas_price) AS max_gas_price
FROM r GROUP BY 1, 2 HAVING count(DISTINCT hash) >= 2
