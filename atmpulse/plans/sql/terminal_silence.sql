WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
l AS (SELECT terminal_id, MAX(tanggal) AS last_seen FROM f WHERE tanggal <= TIMESTAMP '2026-03-01 14:47:13' GROUP BY terminal_id)
SELECT t.terminal_id, l.last_seen,
       CAST(floor(date_diff('microsecond', l.last_seen, TIMESTAMP '2026-03-01 14:47:13') / 60000000) AS BIGINT) AS silent_minutes,
       l.last_seen IS NULL OR floor(date_diff('microsecond', l.last_seen, TIMESTAMP '2026-03-01 14:47:13') / 60000000) >= 180 AS silent
FROM terminals t LEFT JOIN l ON l.terminal_id = t.terminal_id
