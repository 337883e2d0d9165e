-- One status per landed file, first match wins, with its data-line count.
WITH zipst AS (
  SELECT arquivo, CASE WHEN membro IS NULL THEN 'corrupt'
                       WHEN ends_with(membro, regexp_replace(arquivo, '\.zip$', '.csv')) THEN 'ok'
                       ELSE 'no_member' END AS st
  FROM focos_arquivos WHERE grao = 'anual'),
counted AS (SELECT arquivo, COUNT(*) AS n, arg_min(conteudo, linha) AS raw FROM focos_linhas GROUP BY arquivo),
checked AS (
  SELECT c.arquivo, c.n,
         len(list_filter(CASE WHEN a.grao = 'anual'
                              THEN ['latitude', 'longitude', 'data_pas', 'satelite', 'pais', 'estado', 'municipio', 'bioma']
                              ELSE ['lat', 'lon', 'data_hora_gmt', 'satelite', 'pais', 'estado', 'municipio', 'bioma'] END,
                         lambda x: NOT list_contains(string_split(replace(decode(c.raw), '"', ''), ','), x))) = 0 AS ok
  FROM counted c JOIN focos_arquivos a ON a.arquivo = c.arquivo)
SELECT a.arquivo,
       CASE WHEN z.st IN ('corrupt', 'no_member') THEN z.st
            WHEN k.n IS NULL THEN 'no_lines'
            WHEN NOT k.ok THEN 'missing_columns'
            ELSE 'accepted' END AS status,
       greatest(coalesce(k.n, 0) - 1, 0) AS data_lines
FROM focos_arquivos a LEFT JOIN zipst z ON z.arquivo = a.arquivo LEFT JOIN checked k ON k.arquivo = a.arquivo
