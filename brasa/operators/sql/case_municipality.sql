-- Sentinel, else preferred Bahia name, else general Bahia name.
WITH ba AS (SELECT DISTINCT municipio_id, municipio FROM municipio_ba WHERE uf_id = 'BA'),
gen AS (SELECT DISTINCT municipio_id, municipio FROM municipio WHERE uf_id = 'BA')
SELECT p.processo_id,
       CASE WHEN p.municipio_id IS NULL THEN 'Sem registro no banco'
            ELSE COALESCE(ba.municipio, gen.municipio) END AS case_municipality
FROM processo p
LEFT JOIN ba ON ba.municipio_id = p.municipio_id
LEFT JOIN gen ON gen.municipio_id = p.municipio_id
