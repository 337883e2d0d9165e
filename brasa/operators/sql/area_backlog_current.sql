-- Cases currently in each receiving area.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0 AND fim_da_fila = 1)
SELECT m.area_usuario_destino_id AS area_id, a.sigla, COUNT(DISTINCT m.processo_id) AS cases,
       MIN(m.data_hora) AS oldest_at
FROM mov m LEFT JOIN area a ON a.area_id = m.area_usuario_destino_id
GROUP BY 1, 2
