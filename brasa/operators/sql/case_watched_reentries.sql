-- Entries into the watched areas from outside, per case, when at least two.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo
             WHERE data_hora IS NOT NULL AND processo_id IS NOT NULL AND rtrim(processo_id) <> ''),
w AS (SELECT *, LAG(area_usuario_destino_id) OVER (PARTITION BY processo_id ORDER BY data_hora, movimento_id) AS prev_dest
      FROM mov),
e AS (SELECT * FROM w
      WHERE area_usuario_destino_id IN ('0199','0054','0200','0025','0279','0198','0085','0278')
        AND (prev_dest IS NULL OR prev_dest NOT IN ('0199','0054','0200','0025','0279','0198','0085','0278')))
SELECT processo_id, COUNT(*) AS entries, MIN(data_hora) AS first_entry_at, MAX(data_hora) AS last_entry_at
FROM e GROUP BY processo_id HAVING COUNT(*) >= 2
