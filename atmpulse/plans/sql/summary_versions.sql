WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
t AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date,
             time_bucket(INTERVAL 30 MINUTE, ingested_at + INTERVAL 1799999999 MICROSECOND) AS run
      FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
change AS (SELECT DISTINCT trx_date, fitur, isocode, responcode, run FROM t)
SELECT c.trx_date, c.fitur, c.isocode, c.responcode, c.run AS valid_from,
       lead(c.run) OVER (PARTITION BY c.trx_date, c.fitur, c.isocode, c.responcode ORDER BY c.run) AS valid_to,
       COUNT(*) AS total_trx, CAST(SUM(t.amount) AS DECIMAL(28,2)) AS total_amount,
       CASE WHEN c.responcode = '00' THEN 'sukses' WHEN c.responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success
FROM change c JOIN t ON t.trx_date = c.trx_date AND t.fitur IS NOT DISTINCT FROM c.fitur AND t.responcode IS NOT DISTINCT FROM c.responcode AND t.run <= c.run
GROUP BY c.trx_date, c.fitur, c.isocode, c.responcode, c.run
