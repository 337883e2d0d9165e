-- Non-blank cases whose count of live current movements is not one.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo)
SELECT processo_id,
       COUNT(*) FILTER (WHERE fim_da_fila = 1 AND excluido = 0) AS current_rows,
       MAX(data_hora) AS last_at
FROM mov WHERE processo_id IS NOT NULL AND rtrim(processo_id) <> ''
GROUP BY processo_id
HAVING COUNT(*) FILTER (WHERE fim_da_fila = 1 AND excluido = 0) <> 1
