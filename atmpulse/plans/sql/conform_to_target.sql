SELECT tanggal AS TANGGAL, fitur AS Fitur, isocode, responcode, amount, CAST(NULL AS VARCHAR) AS branch_code FROM atm_trx
