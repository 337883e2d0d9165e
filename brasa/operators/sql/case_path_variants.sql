-- Routes of receiving areas with consecutive repeats collapsed, counted over cases.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo
             WHERE excluido = 0 AND processo_id IS NOT NULL AND rtrim(processo_id) <> ''),
s AS (SELECT processo_id, area_usuario_destino_id AS dest, movimento_id, data_hora,
             ROW_NUMBER() OVER w AS seq, LAG(area_usuario_destino_id) OVER w AS prev
      FROM mov WINDOW w AS (PARTITION BY processo_id ORDER BY data_hora ASC NULLS LAST, movimento_id)),
kept AS (SELECT * FROM s WHERE seq = 1 OR dest IS DISTINCT FROM prev),
paths AS (SELECT processo_id, list(dest ORDER BY seq) AS path FROM kept GROUP BY processo_id)
SELECT path, COUNT(*) AS cases, CAST(len(path) AS INTEGER) AS steps FROM paths GROUP BY path
