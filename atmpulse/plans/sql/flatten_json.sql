WITH m AS (SELECT * FROM switch_messages QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1),
v AS (SELECT msg_id, payload FROM m WHERE payload IS NOT NULL AND json_valid(payload)),
t AS (SELECT v.msg_id, j.type, j.value, j.fullkey FROM v, json_tree(v.payload) AS j)
SELECT msg_id,
       replace(regexp_replace(regexp_replace(fullkey, '\[(\d+)\]', '.\1', 'g'), '^\$\.?', ''), '"', '') AS path,
       CASE WHEN type = 'NULL' THEN NULL
            WHEN type = 'VARCHAR' THEN json_extract_string(value, '$')
            ELSE CAST(value AS VARCHAR) END AS value
FROM t WHERE type NOT IN ('OBJECT', 'ARRAY')
