-- The fact: silver rows with the six dimension keys attached; NULL attributes take the NULL member's key, so no row is dropped.
WITH silver AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano,
         TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes,
         coNcm AS cod_ncm, noNcmpt AS desc_item, noUf AS uf_origem, noPaispt AS pais,
         noBlocopt AS bloco_economico, noVia AS via, noUrf AS urf,
         TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS valor_fob_us,
         TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS kgLiquido,
         extract_id, loaded_at
  FROM export_records
),
d_urf AS (SELECT CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS k, v FROM (SELECT DISTINCT urf AS v FROM silver)),
d_uf_origem AS (SELECT CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS k, v FROM (SELECT DISTINCT uf_origem AS v FROM silver)),
d_bloco_economico AS (SELECT CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS k, v FROM (SELECT DISTINCT bloco_economico AS v FROM silver)),
d_via AS (SELECT CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS k, v FROM (SELECT DISTINCT via AS v FROM silver)),
d_pais AS (SELECT CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS k, v FROM (SELECT DISTINCT pais AS v FROM silver)),
d_desc_item AS (SELECT CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS k, v FROM (SELECT DISTINCT desc_item AS v FROM silver)),
fact AS (
  SELECT s.mes, s.ano, s.valor_fob_us, s.kgLiquido, s.cod_ncm,
         d_desc_item.k AS id_desc_item, d_uf_origem.k AS id_uf_origem, d_bloco_economico.k AS id_bloco_economico,
         d_via.k AS id_via, d_pais.k AS id_pais, d_urf.k AS id_urf
  FROM silver s
  JOIN d_desc_item ON s.desc_item IS NOT DISTINCT FROM d_desc_item.v
  JOIN d_uf_origem ON s.uf_origem IS NOT DISTINCT FROM d_uf_origem.v
  JOIN d_bloco_economico ON s.bloco_economico IS NOT DISTINCT FROM d_bloco_economico.v
  JOIN d_via ON s.via IS NOT DISTINCT FROM d_via.v
  JOIN d_pais ON s.pais IS NOT DISTINCT FROM d_pais.v
  JOIN d_urf ON s.urf IS NOT DISTINCT FROM d_urf.v
)
SELECT * FROM fact
