SELECT trx_id, COUNT(*) AS copies, MIN(ingested_at) AS first_ingested, MAX(ingested_at) AS last_ingested,
       COUNT(DISTINCT (tanggal, terminal_id, fitur, isocode, responcode, amount, card_token, issuer_bank, stan, rrn, remark)) = 1 AS identical
FROM atm_trx GROUP BY trx_id HAVING COUNT(*) > 1
