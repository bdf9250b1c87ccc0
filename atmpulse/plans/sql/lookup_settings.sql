WITH k AS (SELECT key_group, key_name, arg_max_null(value, seq) AS value FROM app_settings
           WHERE key_group IS NOT NULL AND key_name IS NOT NULL GROUP BY ALL)
SELECT key_group, map_from_entries(list((key_name, value) ORDER BY key_name)) AS settings FROM k GROUP BY key_group
