-- Members whose dense key differs between the build without the latest run and the full build.
WITH latest AS (SELECT extract_id FROM export_records ORDER BY loaded_at DESC, extract_id DESC LIMIT 1),
a AS (
  SELECT 'urf' AS attribute, noUrf AS v, extract_id FROM export_records
  UNION ALL SELECT 'uf_origem', noUf, extract_id FROM export_records
  UNION ALL SELECT 'bloco_economico', noBlocopt, extract_id FROM export_records
  UNION ALL SELECT 'via', noVia, extract_id FROM export_records
  UNION ALL SELECT 'pais', noPaispt, extract_id FROM export_records
  UNION ALL SELECT 'desc_item', noNcmpt, extract_id FROM export_records
),
kb AS (SELECT attribute, v, row_number() OVER (PARTITION BY attribute ORDER BY v NULLS FIRST) AS k
       FROM (SELECT DISTINCT attribute, v FROM a WHERE extract_id <> (SELECT extract_id FROM latest))),
ka AS (SELECT attribute, v, row_number() OVER (PARTITION BY attribute ORDER BY v NULLS FIRST) AS k
       FROM (SELECT DISTINCT attribute, v FROM a))
SELECT kb.attribute, kb.v AS member, CAST(kb.k AS INTEGER) AS key_before, CAST(ka.k AS INTEGER) AS key_after
FROM kb JOIN ka ON kb.attribute = ka.attribute AND kb.v IS NOT DISTINCT FROM ka.v
WHERE kb.k <> ka.k
