WITH d AS (SELECT CAST(trx_date AS DATE) AS day, COUNT(*) AS rows_,
       COUNT(*) - COUNT(DISTINCT (trx_date, fitur, isocode, responcode, total_trx, total_amount, is_success)) AS repeated
     FROM summary_30m GROUP BY ALL),
s AS (SELECT CAST(range AS DATE) AS day FROM range((SELECT MIN(CAST(trx_date AS DATE)) FROM summary_30m),
        (SELECT MAX(CAST(trx_date AS DATE)) FROM summary_30m) + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT s.day, coalesce(d.rows_, 0) AS rows, coalesce(d.repeated, 0) AS repeated,
       CASE WHEN coalesce(d.rows_, 0) = 0 THEN 'missing' WHEN d.repeated > 0 THEN 'repeated' ELSE 'ok' END AS status
FROM s LEFT JOIN d ON d.day = s.day
