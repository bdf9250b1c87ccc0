WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL)
SELECT trx_day, issuer_bank, CASE WHEN t.bank_code IS NULL THEN NULL ELSE r.issuer_bank = t.bank_code END AS on_us,
       COUNT(*) AS total_trx, COUNT(*) FILTER (WHERE responcode = '00') AS approved_trx,
       CAST(coalesce(SUM(amount) FILTER (WHERE responcode = '00'), 0) AS DECIMAL(28,2)) AS approved_amount
FROM r LEFT JOIN terminals t ON t.terminal_id = r.terminal_id
GROUP BY ALL
