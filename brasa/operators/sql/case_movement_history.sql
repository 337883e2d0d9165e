-- Live movements numbered per case, with the previous destination and gap.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0),
seqd AS (
  SELECT movimento_id, processo_id, data_hora,
         ROW_NUMBER() OVER w AS seq,
         LAG(area_usuario_destino_id) OVER w AS prev_destination,
         LAG(data_hora) OVER w AS prev_time
  FROM mov WINDOW w AS (PARTITION BY processo_id ORDER BY data_hora ASC NULLS LAST, movimento_id))
SELECT movimento_id, processo_id, CAST(seq AS INTEGER) AS seq, data_hora, prev_destination,
       CAST(floor((epoch_us(data_hora) - epoch_us(prev_time)) / 1000000) AS BIGINT) AS gap_seconds
FROM seqd
