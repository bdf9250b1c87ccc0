WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
c AS (SELECT trx_day, fitur, trx_date, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT trx_day, fitur, trx_date AS peak_bucket, n AS peak_trx FROM c
QUALIFY row_number() OVER (PARTITION BY trx_day, fitur ORDER BY n DESC, trx_date ASC) = 1
