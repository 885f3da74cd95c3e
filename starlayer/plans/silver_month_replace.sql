-- Each silver month holds exactly the rows of the latest run that covered it.
WITH s AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, coNcm AS cod_ncm, noNcmpt AS desc_item, noUf AS uf_origem, noPaispt AS pais,
         noBlocopt AS bloco_economico, noVia AS via, noUrf AS urf,
         TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS valor_fob_us, TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS kgLiquido, extract_id, loaded_at
  FROM export_records
),
runs AS (SELECT DISTINCT ano, mes, loaded_at, extract_id FROM s),
w AS (SELECT *, row_number() OVER (PARTITION BY ano, mes ORDER BY loaded_at DESC, extract_id DESC) AS rn FROM runs)
SELECT s.* FROM s JOIN w ON w.rn = 1 AND s.ano IS NOT DISTINCT FROM w.ano AND s.mes IS NOT DISTINCT FROM w.mes
 AND s.loaded_at = w.loaded_at AND s.extract_id = w.extract_id
