-- Silver after applying every run as it landed: per key, the values of its latest run.
WITH r AS (SELECT DISTINCT * FROM export_records),
t AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, coNcm AS cod_ncm, noNcmpt AS desc_item, noUf AS uf_origem, noPaispt AS pais,
         noBlocopt AS bloco_economico, noVia AS via, noUrf AS urf,
         CAST(TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS DOUBLE) AS v, CAST(TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS DOUBLE) AS k, extract_id, loaded_at
  FROM r
),
g AS (SELECT ano, mes, cod_ncm, desc_item, uf_origem, pais, bloco_economico, via, urf, extract_id, loaded_at, SUM(v) AS valor_fob_us, SUM(k) AS kgLiquido FROM t GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY ano, mes, cod_ncm, desc_item, uf_origem, pais, bloco_economico, via, urf ORDER BY loaded_at DESC, extract_id DESC) AS rn FROM g)
SELECT ano, mes, cod_ncm, desc_item, uf_origem, pais, bloco_economico, via, urf, valor_fob_us, kgLiquido, extract_id, loaded_at FROM w WHERE rn = 1
