WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
clean AS (SELECT *, ingested_at >= TIMESTAMP '2026-02-27 00:00:00' AS is_new FROM f
          WHERE tanggal IS NOT NULL AND isocode IS NOT NULL AND ingested_at < TIMESTAMP '2026-02-28 00:00:00')
SELECT date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, fitur, isocode, responcode,
       COUNT(*) AS total_trx, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success,
       COUNT(*) FILTER (is_new) AS new_trx
FROM clean
WHERE CAST(tanggal AS DATE) IN (SELECT CAST(tanggal AS DATE) FROM clean WHERE is_new)
GROUP BY ALL
