WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1)
SELECT CAST(tanggal AS DATE) AS trx_day, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE date_diff('microsecond', tanggal, ingested_at) > 1800000000) AS late,
       COUNT(*) FILTER (WHERE ingested_at >= CAST(CAST(tanggal AS DATE) + 1 AS TIMESTAMP)) AS after_day,
       CAST(floor(MAX(date_diff('microsecond', tanggal, ingested_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM f WHERE tanggal IS NOT NULL GROUP BY ALL
