WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1)
SELECT trx_id, responcode, CASE WHEN responcode = '00' THEN 'sukses' WHEN responcode IN ('Q1','Q2','Q4','Q6','68','91','92') THEN 'gagal_sistem' ELSE 'gagal_bisnis' END AS is_success FROM f
