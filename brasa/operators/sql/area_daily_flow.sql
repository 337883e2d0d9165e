-- Live hand-offs in and out of each area per day.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0 AND data_hora IS NOT NULL),
sides AS (
  SELECT area_usuario_destino_id AS area_id, CAST(data_hora AS DATE) AS day, 1 AS i, 0 AS o FROM mov
  UNION ALL
  SELECT area_usuario_inicio_id, CAST(data_hora AS DATE), 0, 1 FROM mov)
SELECT area_id, day, SUM(i)::BIGINT AS inbound, SUM(o)::BIGINT AS outbound
FROM sides WHERE area_id IS NOT NULL GROUP BY 1, 2
