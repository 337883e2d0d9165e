-- Periods due on 2025-12-16 whose exactly named file had not landed before that midnight.
WITH periods AS (
  SELECT 'anual' AS grao, CAST(y AS VARCHAR) AS periodo FROM range(2003, 2025) t(y)
  UNION ALL SELECT 'mensal', strftime(make_date(2025, CAST(m AS INTEGER), 1), '%Y%m') FROM range(1, 12) t(m)
  UNION ALL SELECT 'diario', strftime(make_date(2025, 12, CAST(d AS INTEGER)), '%Y%m%d') FROM range(1, 16) t(d)),
named AS (
  SELECT grao, periodo,
         CASE grao WHEN 'anual' THEN 'focos_br_todos-sats_' || periodo || '.zip'
                   WHEN 'mensal' THEN 'focos_mensal_br_' || periodo || '.csv'
                   ELSE 'focos_diario_br_' || periodo || '.csv' END AS arquivo
  FROM periods)
SELECT n.grao, n.periodo, n.arquivo FROM named n
WHERE NOT EXISTS (SELECT 1 FROM focos_arquivos f
                  WHERE f.arquivo = n.arquivo AND f.recebido_em < TIMESTAMP '2025-12-16 00:00:00')
