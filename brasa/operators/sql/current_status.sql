-- Current, non-deleted movements with their lookups.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo),
st AS (SELECT DISTINCT codigo, nome FROM codigo_processo WHERE tabela = 'status_processo')
SELECT m.movimento_id, m.processo_id, m.data_hora AS current_at, st.nome AS current_status,
       ui.nome AS current_sender, ai.sigla AS current_sender_area,
       ud.nome AS current_owner, ad.sigla AS current_owner_area
FROM mov m
LEFT JOIN st ON st.codigo = m.status_processo_id
LEFT JOIN usuario ui ON ui.usuario_id = m.usuario_inicio_id
LEFT JOIN usuario ud ON ud.usuario_id = m.usuario_destino_id
LEFT JOIN area ai ON ai.area_id = m.area_usuario_inicio_id
LEFT JOIN area ad ON ad.area_id = m.area_usuario_destino_id
WHERE m.fim_da_fila = 1 AND m.excluido = 0
