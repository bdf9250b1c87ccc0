WITH ids AS (SELECT DISTINCT trx_id FROM atm_trx WHERE trx_id IS NOT NULL)
SELECT trx_id, CAST(ntile(16) OVER (ORDER BY trx_id) AS INTEGER) AS chunk FROM ids
