WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1)
SELECT trx_id, CASE WHEN tanggal IS NULL THEN 'missing_tanggal' ELSE 'missing_isocode' END AS reject_reason, ingested_at
FROM f WHERE tanggal IS NULL OR isocode IS NULL
