-- Live hand-offs and distinct cases per (from, to) area pair.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0)
SELECT area_usuario_inicio_id AS from_area, area_usuario_destino_id AS to_area,
       COUNT(*) AS handoffs, COUNT(DISTINCT processo_id) AS cases
FROM mov GROUP BY 1, 2
