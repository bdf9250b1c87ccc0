WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1), r AS (SELECT *, date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, CAST(tanggal AS DATE) AS trx_day, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f WHERE isocode = 210 AND tanggal IS NOT NULL),
a AS (SELECT trx_date, fitur, is_success, COUNT(*) AS actual_trx FROM r GROUP BY ALL),
fc AS (SELECT DISTINCT trx_date, fitur, is_success, total_trx FROM forecast_store WHERE isocode = 210),
j AS (SELECT coalesce(a.trx_date, fc.trx_date) AS trx_date, coalesce(a.fitur, fc.fitur) AS fitur,
             coalesce(a.is_success, fc.is_success) AS is_success,
             coalesce(a.actual_trx, 0) AS actual_trx, fc.total_trx AS forecast_trx
      FROM a FULL OUTER JOIN fc ON a.trx_date = fc.trx_date AND a.fitur = fc.fitur AND a.is_success = fc.is_success),
flags AS (SELECT trx_date, fitur, is_success, actual_trx, forecast_trx,
       CASE WHEN forecast_trx IS NULL THEN NULL WHEN actual_trx > 1.5 * forecast_trx THEN 'high'
            WHEN actual_trx < forecast_trx / 1.5 THEN 'low' ELSE 'ok' END AS flag
FROM j WHERE trx_date BETWEEN (SELECT min(trx_date) FROM forecast_store) AND (SELECT max(trx_date) FROM forecast_store)),
bad AS (SELECT *, trx_date - to_minutes(30 * row_number() OVER (PARTITION BY fitur, is_success, flag ORDER BY trx_date)) AS run
        FROM flags WHERE flag IN ('high', 'low')),
bucket AS (SELECT *, min(trx_date) OVER (PARTITION BY fitur, is_success, flag, run) AS started_at FROM bad),
incident AS (SELECT fitur, is_success, flag, started_at, max(trx_date) + INTERVAL 30 MINUTE AS ended_at,
                    SUM(actual_trx) AS actual_trx, SUM(forecast_trx) AS forecast_trx FROM bucket GROUP BY ALL),
trx AS (SELECT b.fitur, b.is_success, b.started_at, r.terminal_id, r.responcode FROM r JOIN bucket b USING (trx_date, fitur, is_success)),
code AS (SELECT fitur, is_success, started_at, responcode, COUNT(*) AS n FROM trx WHERE responcode IS NOT NULL GROUP BY 1, 2, 3, 4
         QUALIFY row_number() OVER (PARTITION BY fitur, is_success, started_at ORDER BY n DESC, responcode) = 1),
terminal AS (SELECT fitur, is_success, started_at, terminal_id, COUNT(*) AS n, COUNT(*) OVER (PARTITION BY fitur, is_success, started_at) AS terminals
             FROM trx WHERE terminal_id IS NOT NULL GROUP BY 1, 2, 3, 4
             QUALIFY row_number() OVER (PARTITION BY fitur, is_success, started_at ORDER BY n DESC, terminal_id) = 1)
SELECT fitur, is_success, flag, started_at, ended_at, actual_trx, forecast_trx, coalesce(terminals, 0) AS terminals,
       responcode AS main_responcode, terminal_id AS main_terminal, coalesce(terminal.n, 0) AS main_terminal_trx
FROM incident LEFT JOIN code USING (fitur, is_success, started_at) LEFT JOIN terminal USING (fitur, is_success, started_at)
