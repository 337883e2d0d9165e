-- UTF-8 when every line of the file decodes as UTF-8, else Latin-1.
SELECT arquivo, CASE WHEN bool_and(try(decode(conteudo)) IS NOT NULL) THEN 'utf-8' ELSE 'latin-1' END AS encoding
FROM focos_linhas GROUP BY arquivo
