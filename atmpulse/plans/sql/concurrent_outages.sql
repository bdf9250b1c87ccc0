WITH f AS (SELECT * FROM atm_trx QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY ingested_at) = 1),
g AS (SELECT terminal_id, tanggal AS gap_start, lead(tanggal) OVER (PARTITION BY terminal_id ORDER BY tanggal) AS gap_end
      FROM f WHERE tanggal IS NOT NULL AND terminal_id IS NOT NULL),
o AS (SELECT t.province, g.gap_start, g.gap_end FROM g JOIN terminals t USING (terminal_id)
      WHERE date_diff('microsecond', gap_start, gap_end) > CAST(720 AS BIGINT) * 60000000),
edge AS (SELECT province, gap_start AS moment FROM o UNION SELECT province, gap_end FROM o),
level AS (SELECT e.province, e.moment, (SELECT COUNT(*) FROM o WHERE o.province IS NOT DISTINCT FROM e.province AND o.gap_start <= e.moment AND e.moment < o.gap_end) AS down
          FROM edge e),
changed AS (SELECT * FROM level QUALIFY down IS DISTINCT FROM lag(down) OVER (PARTITION BY province ORDER BY moment)),
period AS (SELECT province, moment AS started_at, lead(moment) OVER (PARTITION BY province ORDER BY moment) AS ended_at, down FROM changed)
SELECT province, started_at, ended_at, down AS terminals_down,
       down / (SELECT COUNT(*) FROM terminals t WHERE t.province IS NOT DISTINCT FROM period.province) AS share
FROM period WHERE down > 0
