-- The hand-off that brought a case into each watched area for the first time. One without a time comes before all others.
SELECT processo_id, area_usuario_destino_id AS area_id,
       entry.receiver AS usuario_id, entry.at AS data_hora, entry.id AS movimento_id
FROM (SELECT processo_id, area_usuario_destino_id,
             min({'timed': data_hora IS NOT NULL, 'at': data_hora, 'id': movimento_id, 'receiver': usuario_destino_id}) AS entry
      FROM movimento_processo
      WHERE list_contains(['0025', '0054', '0085', '0198', '0199', '0200', '0278', '0279'], area_usuario_destino_id)
        AND rtrim(processo_id) != ''
      GROUP BY ALL)
