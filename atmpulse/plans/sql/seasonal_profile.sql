WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
days AS (SELECT isodow(CAST(range AS DATE)) AS weekday, COUNT(*) AS n_days
         FROM range(TIMESTAMP '2026-02-02', TIMESTAMP '2026-03-02', INTERVAL 1 DAY) GROUP BY ALL),
c AS (SELECT isodow(tanggal) AS weekday, hour(tanggal) * 2 + CASE WHEN minute(tanggal) >= 30 THEN 1 ELSE 0 END AS slot,
             fitur, COUNT(*) AS n FROM r
      WHERE tanggal >= TIMESTAMP '2026-02-02 00:00:00' AND tanggal < TIMESTAMP '2026-03-02 00:00:00' GROUP BY ALL)
SELECT CAST(c.weekday AS INTEGER) AS weekday, CAST(slot AS INTEGER) AS slot, fitur, n / n_days AS avg_trx
FROM c JOIN days USING (weekday)
