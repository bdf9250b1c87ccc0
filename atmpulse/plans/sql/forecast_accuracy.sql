WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
a AS (SELECT trx_date, fitur, is_success, COUNT(*) AS actual_trx FROM r GROUP BY ALL),
fc AS (SELECT DISTINCT trx_date, fitur, is_success, total_trx FROM forecast_store WHERE isocode = 210
       AND trx_date >= TIMESTAMP '2026-02-22 00:00:00' AND trx_date < TIMESTAMP '2026-03-01 00:00:00')
SELECT fc.fitur, fc.is_success, COUNT(*) AS n,
       AVG(abs(coalesce(a.actual_trx, 0) - fc.total_trx)) AS mae,
       AVG(fc.total_trx - coalesce(a.actual_trx, 0)) AS bias,
       CASE WHEN SUM(coalesce(a.actual_trx, 0)) = 0 THEN NULL
            ELSE SUM(abs(coalesce(a.actual_trx, 0) - fc.total_trx)) / SUM(coalesce(a.actual_trx, 0)) END AS wape
FROM fc LEFT JOIN a ON a.trx_date = fc.trx_date AND a.fitur = fc.fitur AND a.is_success = fc.is_success
GROUP BY fc.fitur, fc.is_success
