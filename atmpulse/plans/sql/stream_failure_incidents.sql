WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), m AS (
SELECT date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, fitur, ingested_at,
  COUNT(*) AS n, COUNT(*) FILTER (WHERE responcode IN ('Q1','Q2','Q4','Q6','68','91','92')) AS g
FROM f WHERE isocode = 210 AND tanggal IS NOT NULL GROUP BY ALL), c AS (
SELECT trx_date, fitur, ingested_at, SUM(n) OVER w AS total, SUM(g) OVER w AS gagal_sistem
FROM m WINDOW w AS (PARTITION BY trx_date, fitur ORDER BY ingested_at)), b AS (
SELECT trx_date, fitur, MAX(total) AS total, MAX(gagal_sistem) AS gagal_sistem,
  MIN(ingested_at) FILTER (WHERE total >= 20 AND gagal_sistem / total >= 0.10) AS known_at
FROM c GROUP BY trx_date, fitur), s AS (
SELECT *, trx_date - to_minutes(30 * row_number() OVER (PARTITION BY fitur ORDER BY trx_date)) AS run
FROM b WHERE total >= 20 AND gagal_sistem / total >= 0.10)
SELECT fitur, MIN(trx_date) AS started_at, MAX(trx_date) + INTERVAL 30 MINUTE AS ended_at, CAST(SUM(total) AS BIGINT) AS total,
  CAST(SUM(gagal_sistem) AS BIGINT) AS gagal_sistem, MAX(gagal_sistem / total) AS peak_share, MIN(known_at) AS known_at
FROM s GROUP BY fitur, run
