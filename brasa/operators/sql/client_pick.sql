-- The client shown for a case: lowest action flag, an unset one first, then lowest id.
SELECT processo_id, pick.client AS cliente_id, pick.flag AS gerador_acao, clients AS registro_count,
       if(clients > 1, '0', pick.flag) AS gerador_acao_final,
       municipio AS client_municipality, uf_id AS client_state
FROM (SELECT processo_id, count(*) AS clients,
             min({'known': gerador_acao IS NOT NULL, 'flag': gerador_acao, 'client': cliente_id}) AS pick
      FROM processo_cliente GROUP BY processo_id)
LEFT JOIN (SELECT cliente_id, municipio, uf_id
           FROM cliente JOIN cep USING (cep_id)
           JOIN (SELECT DISTINCT municipio_id, uf_id, municipio FROM municipio) USING (municipio_id, uf_id))
  ON cliente_id = pick.client
