SELECT
  (SELECT COUNT(*) FROM summary_30m WHERE trx_date >= TIMESTAMP '2026-02-28 00:00:00'
     AND trx_date < TIMESTAMP '2026-03-01 00:00:00' AND isocode = 210) AS total_in_summary_daily,
  CAST(0 AS BIGINT) AS total_in_summary_h1
