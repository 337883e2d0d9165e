-- Cases currently assigned per receiving user.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0 AND fim_da_fila = 1)
SELECT m.usuario_destino_id AS usuario_id, u.nome, COUNT(DISTINCT m.processo_id) AS cases,
       MAX(m.data_hora) AS latest_at
FROM mov m LEFT JOIN usuario u ON u.usuario_id = m.usuario_destino_id
GROUP BY 1, 2
