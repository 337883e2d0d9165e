-- A case's movements as a list, newest first: past its head, the first one not sent by an excluded area.
SELECT processo_id, past.at AS previous_at, status.nome AS previous_status,
       sender.nome AS previous_sender, past.sender_area AS previous_sender_area
FROM (SELECT processo_id,
             list_filter(list({'at': data_hora, 'status': status_processo_id, 'sender': usuario_inicio_id,
                               'sender_area': sigla} ORDER BY data_hora DESC NULLS LAST, movimento_id DESC)[2:],
                         lambda step: step.sender_area NOT IN ('ATEND', 'SISTEMA'))[1] AS past
      FROM (SELECT DISTINCT * FROM movimento_processo WHERE excluido = 0)
      LEFT JOIN area ON area_id = area_usuario_inicio_id
      GROUP BY processo_id)
LEFT JOIN (SELECT DISTINCT codigo, nome FROM codigo_processo WHERE tabela = 'status_processo') status
  ON codigo = past.status
LEFT JOIN usuario sender ON sender.usuario_id = past.sender
WHERE past IS NOT NULL
