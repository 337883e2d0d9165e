-- One row per first arrival and current movement of a case, with what the other queries say about the case.
WITH code_names AS (SELECT tabela, map(list(codigo), list(nome)) AS names
                    FROM (SELECT DISTINCT tabela, codigo, nome FROM codigo_processo WHERE codigo IS NOT NULL)
                    GROUP BY tabela),
cases AS (SELECT processo_id, numero AS case_number, descricao AS description, data_formacao AS opened_at,
                 (SELECT names FROM code_names WHERE tabela = 'familia_processo')[familia_processo_id] AS case_family,
                 (SELECT names FROM code_names WHERE tabela = 'grupo_tipo_processo')[grupo_tipo_processo_id] AS case_group,
                 (SELECT names FROM code_names WHERE tabela = 'tipo_processo')[tipo_processo_id] AS case_type,
                 case_municipality
          FROM processo JOIN (case_municipality.sql) USING (processo_id))
SELECT processo_id AS case_id, case_number, case_family, case_group, case_type, description, opened_at,
       if(cases.processo_id IS NULL, 'Sem registro no banco', case_municipality) AS case_municipality,
       arrival.data_hora AS arrived_at, place.area AS arrival_area, place.sigla AS arrival_area_abbr,
       owner.nome AS arrival_owner,
       current_at, current_sender, current_sender_area, current_status, current_owner, current_owner_area,
       exited_at, client_municipality, client_state,
       previous_at, previous_status, previous_sender, previous_sender_area
FROM (first_arrival_per_case.sql) arrival
LEFT JOIN cases USING (processo_id)
LEFT JOIN (current_status.sql) USING (processo_id)
LEFT JOIN (first_exit_per_case.sql) USING (processo_id)
LEFT JOIN (client_pick.sql) USING (processo_id)
LEFT JOIN (previous_status.sql) USING (processo_id)
LEFT JOIN area place ON place.area_id = arrival.area_id
LEFT JOIN usuario owner ON owner.usuario_id = arrival.usuario_id
ORDER BY case_id
