WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL)
SELECT trx_date, fitur, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE is_success = 'sukses') AS sukses,
       COUNT(*) FILTER (WHERE is_success = 'gagal_sistem') AS gagal_sistem,
       COUNT(*) FILTER (WHERE is_success = 'gagal_bisnis') AS gagal_bisnis,
       COUNT(*) FILTER (WHERE is_success = 'sukses') / COUNT(*) AS success_rate
FROM r GROUP BY trx_date, fitur
