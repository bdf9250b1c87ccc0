WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
parsed AS (
  SELECT job_id, is_active, fitur, isocode, is_success, column_ds,
         coalesce(regexp_full_match(column_to_predict, '^\s*\[\s*(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*\]\s*$'), false) AS ok,
         CASE WHEN coalesce(regexp_full_match(column_to_predict, '^\s*\[\s*(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*\]\s*$'), false)
              THEN list_transform(regexp_extract_all(column_to_predict, '''[^'']*''|"[^"]*"'), lambda m: m[2:-2]) END AS measures
  FROM prediction_jobs),
statused AS (
  SELECT *, CASE WHEN is_active IS DISTINCT FROM 'Y' THEN 'inactive'
                 WHEN NOT ok THEN 'bad_measures'
                 WHEN len(list_filter(measures, lambda m: m NOT IN ('total_trx', 'total_amount'))) > 0 THEN 'unknown_measure'
                 ELSE 'active' END AS status
  FROM parsed),
raw AS (SELECT date_trunc('hour', tanggal) + to_minutes(CAST((minute(tanggal) // 30) * 30 AS BIGINT)) AS trx_date, fitur, isocode, responcode, COUNT(*) AS total_trx,
               SUM(amount) AS total_amount, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success
        FROM f WHERE tanggal IS NOT NULL GROUP BY ALL),
covered AS (SELECT DISTINCT CAST(trx_date AS DATE) AS d FROM summary_30m WHERE isocode = 210),
h AS (SELECT trx_date, fitur, isocode, is_success, total_trx, total_amount
      FROM (SELECT DISTINCT * FROM summary_30m WHERE trx_date < TIMESTAMP '2026-03-01 00:00:00') s
      WHERE CAST(trx_date AS DATE) IN (SELECT d FROM covered)
      UNION ALL
      SELECT trx_date, fitur, isocode, is_success, total_trx, total_amount FROM raw
      WHERE trx_date < TIMESTAMP '2026-03-01 14:30:00' AND CAST(trx_date AS DATE) NOT IN (SELECT d FROM covered)),
jobs AS (SELECT * FROM statused WHERE status = 'active'),
b AS (SELECT j.job_id, h.trx_date, SUM(h.total_trx) AS t, SUM(h.total_amount) AS a
      FROM h JOIN jobs j ON h.fitur = j.fitur AND h.isocode = j.isocode AND h.is_success = j.is_success
      GROUP BY ALL),
series AS (
  SELECT b.job_id, 'total_trx' AS measure, trx_date AS ds, CAST(t AS DOUBLE) AS y FROM b JOIN jobs USING (job_id)
  WHERE t IS NOT NULL AND list_contains(measures, 'total_trx')
  UNION ALL
  SELECT b.job_id, 'total_amount' AS measure, trx_date AS ds, CAST(a AS DOUBLE) AS y FROM b JOIN jobs USING (job_id)
  WHERE a IS NOT NULL AND list_contains(measures, 'total_amount')),
lines AS (SELECT job_id, measure, regr_slope(y, epoch(ds) / 3600.0) AS slope,
                 regr_intercept(y, epoch(ds) / 3600.0) AS intercept
          FROM series GROUP BY job_id, measure HAVING COUNT(DISTINCT ds) >= 2),
grid AS (SELECT range AS ds FROM range(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-03-01 15:30:00', INTERVAL 30 MINUTE)),
yhat AS (SELECT job_id, measure, grid.ds, intercept + slope * epoch(grid.ds) / 3600.0 AS yhat FROM lines, grid),
good AS (SELECT * FROM yhat WHERE yhat > 0 AND NOT isnan(yhat)),
wide AS (SELECT job_id, ds, COUNT(*) AS n,
                MAX(yhat) FILTER (WHERE measure = 'total_trx') AS total_trx,
                MAX(yhat) FILTER (WHERE measure = 'total_amount') AS total_amount
         FROM good GROUP BY job_id, ds)
SELECT w.job_id, w.ds AS trx_date, j.fitur, j.isocode, j.is_success, w.total_trx, w.total_amount
FROM wide w JOIN jobs j USING (job_id) WHERE w.n = len(j.measures)
