WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
a AS (SELECT trx_date, fitur, is_success, COUNT(*) AS actual_trx FROM r GROUP BY ALL),
fc AS (SELECT DISTINCT trx_date, fitur, is_success, total_trx FROM forecast_store WHERE isocode = 210),
j AS (SELECT coalesce(a.trx_date, fc.trx_date) AS trx_date, coalesce(a.fitur, fc.fitur) AS fitur,
             coalesce(a.is_success, fc.is_success) AS is_success,
             coalesce(a.actual_trx, 0) AS actual_trx, fc.total_trx AS forecast_trx
      FROM a FULL OUTER JOIN fc ON a.trx_date = fc.trx_date AND a.fitur = fc.fitur AND a.is_success = fc.is_success)
SELECT trx_date, fitur, is_success, actual_trx, forecast_trx,
       CASE WHEN forecast_trx IS NULL THEN NULL WHEN actual_trx > 1.5 * forecast_trx THEN 'high'
            WHEN actual_trx < forecast_trx / 1.5 THEN 'low' ELSE 'ok' END AS flag
FROM j WHERE trx_date >= TIMESTAMP '2026-03-01 00:00:00' AND trx_date < TIMESTAMP '2026-03-01 14:30:00'
