SELECT fitur, COUNT(*) AS n FROM atm_trx
WHERE tanggal >= TIMESTAMP '2026-03-01 00:00:00' AND tanggal < TIMESTAMP '2026-03-02 00:00:00' GROUP BY fitur
