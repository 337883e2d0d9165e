-- Yearly archives: the CSV member ending with the expected name, or why none is read.
SELECT arquivo, membro,
       CASE WHEN membro IS NULL THEN 'corrupt'
            WHEN ends_with(membro, regexp_replace(arquivo, '\.zip$', '.csv')) THEN 'ok'
            ELSE 'no_member' END AS status
FROM focos_arquivos WHERE grao = 'anual'
