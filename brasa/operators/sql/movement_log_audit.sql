-- Quality counts of the hand-off log, one row per metric.
WITH mov AS (SELECT DISTINCT * FROM movimento_processo),
st AS (SELECT DISTINCT codigo FROM codigo_processo WHERE tabela = 'status_processo'),
flags AS (
  SELECT m.*,
         (m.processo_id IS NULL OR rtrim(m.processo_id) = '') AS blank,
         (m.area_usuario_inicio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM area a WHERE a.area_id = m.area_usuario_inicio_id))
         OR (m.area_usuario_destino_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM area a WHERE a.area_id = m.area_usuario_destino_id)) AS bad_area,
         (m.usuario_inicio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usuario u WHERE u.usuario_id = m.usuario_inicio_id))
         OR (m.usuario_destino_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usuario u WHERE u.usuario_id = m.usuario_destino_id)) AS bad_user,
         NOT EXISTS (SELECT 1 FROM st WHERE st.codigo = m.status_processo_id) AS bad_status,
         NOT EXISTS (SELECT 1 FROM processo p WHERE p.processo_id = m.processo_id) AS no_case
  FROM mov m),
per_case AS (SELECT processo_id, COUNT(*) FILTER (WHERE fim_da_fila = 1 AND excluido = 0) AS n
             FROM mov WHERE processo_id IS NOT NULL AND rtrim(processo_id) <> '' GROUP BY processo_id)
SELECT 'rows' AS metric, (SELECT COUNT(*) FROM movimento_processo)::BIGINT AS value
UNION ALL SELECT 'movements', (SELECT COUNT(*) FROM mov)
UNION ALL SELECT 'repeated_rows', (SELECT COUNT(*) FROM movimento_processo) - (SELECT COUNT(*) FROM mov)
UNION ALL SELECT 'blank_case_ids', (SELECT COUNT(*) FROM flags WHERE blank)
UNION ALL SELECT 'null_times', (SELECT COUNT(*) FROM mov WHERE data_hora IS NULL)
UNION ALL SELECT 'null_destinations', (SELECT COUNT(*) FROM mov WHERE area_usuario_destino_id IS NULL)
UNION ALL SELECT 'unknown_areas', (SELECT COUNT(*) FROM flags WHERE bad_area)
UNION ALL SELECT 'unknown_users', (SELECT COUNT(*) FROM flags WHERE bad_user)
UNION ALL SELECT 'unknown_statuses', (SELECT COUNT(*) FROM flags WHERE bad_status)
UNION ALL SELECT 'orphan_movements', (SELECT COUNT(*) FROM flags WHERE NOT blank AND no_case)
UNION ALL SELECT 'cases_without_current', (SELECT COUNT(*) FROM per_case WHERE n = 0)
UNION ALL SELECT 'cases_with_several_current', (SELECT COUNT(*) FROM per_case WHERE n >= 2)
