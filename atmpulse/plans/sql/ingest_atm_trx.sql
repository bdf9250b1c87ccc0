WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1)
SELECT *, CAST(tanggal AS DATE) AS trx_day FROM f WHERE tanggal IS NOT NULL AND isocode IS NOT NULL
