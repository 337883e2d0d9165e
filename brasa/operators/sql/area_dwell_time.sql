-- Hours in each receiving area until the case's next live hand-off.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0),
nxt AS (
  SELECT area_usuario_destino_id AS area_id, data_hora,
         LEAD(data_hora) OVER (PARTITION BY processo_id ORDER BY data_hora ASC NULLS LAST, movimento_id) AS next_time
  FROM mov)
SELECT area_id, COUNT(*) AS handoffs,
       AVG((epoch_us(next_time) - epoch_us(data_hora)) / 3.6e9) AS mean_hours,
       MAX((epoch_us(next_time) - epoch_us(data_hora)) / 3.6e9) AS max_hours
FROM nxt WHERE data_hora IS NOT NULL AND next_time IS NOT NULL GROUP BY area_id
