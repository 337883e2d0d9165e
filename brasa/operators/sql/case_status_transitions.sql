-- Status pairs of consecutive live movements.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0),
t AS (SELECT processo_id, status_processo_id AS to_status,
             LAG(status_processo_id) OVER w AS from_status, ROW_NUMBER() OVER w AS seq
      FROM mov WINDOW w AS (PARTITION BY processo_id ORDER BY data_hora ASC NULLS LAST, movimento_id))
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT processo_id) AS cases
FROM t WHERE seq > 1 GROUP BY 1, 2
