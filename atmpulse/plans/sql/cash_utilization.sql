WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
w AS (SELECT trx_day, terminal_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS wd_amount FROM r
      WHERE fitur = 'WD' AND responcode = '00' AND amount IS NOT NULL AND terminal_id IS NOT NULL
      GROUP BY trx_day, terminal_id)
SELECT w.terminal_id, w.trx_day, w.wd_amount, t.cash_capacity, CAST(w.wd_amount AS DOUBLE) / t.cash_capacity AS utilization
FROM w JOIN terminals t ON t.terminal_id = w.terminal_id WHERE t.cash_capacity > 0
