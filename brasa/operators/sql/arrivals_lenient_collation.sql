-- Where each case first arrived, with letter case and trailing spaces of ids and codes ignored. All areas reached at that
-- time count, and the case shows its id as the earliest of these hand-offs spells it.
SELECT first_value(arrival.id_text) OVER (PARTITION BY folded_id ORDER BY arrival.id) AS processo_id,
       arrival.area_text AS area_id, arrival.receiver AS usuario_id, arrival.at AS data_hora, arrival.id AS movimento_id
FROM (SELECT lower(rtrim(processo_id, ' ')) AS folded_id, lower(rtrim(area_usuario_destino_id, ' ')) AS folded_area,
             min({'at': data_hora, 'id': movimento_id, 'receiver': usuario_destino_id,
                  'id_text': rtrim(processo_id, ' '), 'area_text': rtrim(area_usuario_destino_id, ' ')}) AS arrival
      FROM movimento_processo
      GROUP BY ALL
      HAVING folded_id != '' AND folded_area IN ('0025', '0054', '0085', '0198', '0199', '0200', '0278', '0279')
         AND count(*) = count(data_hora))
QUALIFY arrival.at = min(arrival.at) OVER (PARTITION BY folded_id)
