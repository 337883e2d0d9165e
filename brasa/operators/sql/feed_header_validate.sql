-- Required names missing from each file's header (its smallest line, quotes removed).
WITH hdr AS (SELECT arquivo, arg_min(conteudo, linha) AS raw FROM focos_linhas GROUP BY arquivo),
named AS (
  SELECT h.arquivo, a.grao, string_split(replace(decode(h.raw), '"', ''), ',') AS header
  FROM hdr h JOIN focos_arquivos a ON a.arquivo = h.arquivo),
req AS (
  SELECT *, CASE WHEN grao = 'anual'
                 THEN ['latitude', 'longitude', 'data_pas', 'satelite', 'pais', 'estado', 'municipio', 'bioma']
                 ELSE ['lat', 'lon', 'data_hora_gmt', 'satelite', 'pais', 'estado', 'municipio', 'bioma'] END AS required
  FROM named)
SELECT arquivo, list_filter(required, lambda x: NOT list_contains(header, x)) AS missing,
       len(list_filter(required, lambda x: NOT list_contains(header, x))) = 0 AS accepted
FROM req
