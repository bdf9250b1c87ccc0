WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1)
SELECT trx_id,
       CASE WHEN tanggal BETWEEN TIMESTAMP '1753-01-01' AND TIMESTAMP '9999-12-31 23:59:59.999999' THEN date_trunc('second', tanggal) END AS tanggal,
       CASE WHEN ingested_at BETWEEN TIMESTAMP '1753-01-01' AND TIMESTAMP '9999-12-31 23:59:59.999999' THEN date_trunc('second', ingested_at) END AS ingested_at,
       substr(terminal_id, 1, 50) AS terminal_id, substr(fitur, 1, 50) AS fitur, substr(responcode, 1, 50) AS responcode,
       substr(remark, 1, 50) AS remark, amount
FROM f
