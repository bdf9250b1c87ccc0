WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
r AS (SELECT * FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
judged AS (
  SELECT a.trx_id, a.tanggal, a.fitur, COUNT(b.trx_id) > 0 AS recovered, COUNT(b.trx_id) FILTER (b.terminal_id = a.terminal_id) > 0 AS here
  FROM r a LEFT JOIN r b ON b.responcode = '00' AND b.card_token = a.card_token AND b.fitur = a.fitur
                        AND b.tanggal > a.tanggal AND b.tanggal <= a.tanggal + INTERVAL 15 MINUTE
  WHERE a.responcode IN ('Q1','Q2','Q4','Q6','68','91','92') GROUP BY ALL)
SELECT date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, fitur, COUNT(*) AS failures,
       COUNT(*) FILTER (recovered) AS recovered, COUNT(*) FILTER (here) AS recovered_here, COUNT(*) FILTER (recovered) / COUNT(*) AS recovery_rate
FROM judged GROUP BY ALL
