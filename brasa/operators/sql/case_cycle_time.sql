-- Hours from a case's arrival in the watched areas until it leaves them. Both are found by walking through its
-- hand-offs in time order: an area counts from its first hand-off, and not at all if one of them has no time.
WITH steps AS (
  SELECT DISTINCT movimento_id, processo_id, data_hora AS moment,
         list_contains(watched.codes, area_usuario_destino_id) AS inside,
         list_contains(watched.codes, area_usuario_inicio_id) AND NOT list_contains(watched.codes, area_usuario_destino_id) AS leaves,
         bool_or(data_hora IS NULL) OVER (PARTITION BY processo_id, area_usuario_destino_id) AS hidden
  FROM movimento_processo, (SELECT ['0025', '0054', '0085', '0198', '0199', '0200', '0278', '0279'] AS codes) AS watched
  WHERE rtrim(processo_id) != ''),
seen AS (
  SELECT *, min(moment) FILTER (WHERE inside AND NOT hidden) OVER (PARTITION BY processo_id ORDER BY moment) AS arrived_at
  FROM steps WHERE moment IS NOT NULL)
SELECT processo_id, arrived_at, min(moment) AS exited_at, (epoch_us(min(moment)) - epoch_us(arrived_at)) / 3.6e9 AS hours
FROM seen WHERE leaves AND arrived_at IS NOT NULL
GROUP BY processo_id, arrived_at
