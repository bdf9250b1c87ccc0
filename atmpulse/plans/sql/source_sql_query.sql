SELECT tanggal, fitur, isocode, responcode, amount FROM atm_trx WHERE isocode = 210
