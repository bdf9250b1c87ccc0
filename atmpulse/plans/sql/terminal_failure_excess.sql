WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
own AS (SELECT date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, fitur, terminal_id,
               COUNT(*) AS n, COUNT(*) FILTER (responcode IN ('Q1','Q2','Q4','Q6','68','91','92')) AS failures
        FROM f WHERE isocode = 210 AND tanggal IS NOT NULL AND terminal_id IS NOT NULL GROUP BY ALL),
pair AS (SELECT a.terminal_id, a.trx_date, a.fitur, a.n, a.failures, SUM(b.failures) / SUM(b.n) AS p
         FROM own a JOIN own b ON b.trx_date = a.trx_date AND b.fitur IS NOT DISTINCT FROM a.fitur AND b.terminal_id <> a.terminal_id GROUP BY ALL),
s AS (SELECT terminal_id, SUM(n) AS n, SUM(failures) AS failures, SUM(n * p) AS expected, SUM(n * p * (1 - p)) AS variance FROM pair GROUP BY ALL)
SELECT terminal_id, n, failures, expected, failures - expected AS excess, CASE WHEN variance > 0 THEN (failures - expected) / sqrt(variance) END AS score
FROM s JOIN terminals USING (terminal_id)
