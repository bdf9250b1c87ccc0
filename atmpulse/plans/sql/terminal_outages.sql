WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
g AS (SELECT terminal_id, tanggal AS gap_start, lead(tanggal) OVER (PARTITION BY terminal_id ORDER BY tanggal) AS gap_end
      FROM f WHERE tanggal IS NOT NULL AND terminal_id IS NOT NULL)
SELECT terminal_id, gap_start, gap_end, CAST(floor(date_diff('microsecond', gap_start, gap_end) / 60000000) AS BIGINT) AS gap_minutes
FROM g WHERE gap_end IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) > CAST(120 AS BIGINT) * 60000000
