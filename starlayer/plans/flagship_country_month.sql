-- Value and weight per destination country and month, through the star: silver typed from the
-- raw extracts, country keys numbered NULL first then by bytes, fact rows with all six
-- attributes present, then totals per (ano, mes, pais) recovered through the country key.
WITH silver AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano,
         TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes,
         noPaispt AS pais,
         TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS valor_fob_us,
         TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS kgLiquido,
         noUrf, noUf, noBlocopt, noVia, noNcmpt
  FROM export_records
),
dim_pais AS (
  SELECT row_number() OVER (ORDER BY pais NULLS FIRST) AS id_pais, pais
  FROM (SELECT DISTINCT pais FROM silver)
),
fact AS (
  SELECT s.ano, s.mes, s.valor_fob_us, s.kgLiquido, d.id_pais
  FROM silver s JOIN dim_pais d ON s.pais = d.pais
  WHERE s.noUrf IS NOT NULL AND s.noUf IS NOT NULL AND s.noBlocopt IS NOT NULL
    AND s.noVia IS NOT NULL AND s.noNcmpt IS NOT NULL
)
SELECT f.ano, f.mes, d.pais,
       SUM(CAST(f.valor_fob_us AS DOUBLE)) AS total_fob_us,
       SUM(CAST(f.kgLiquido AS DOUBLE)) AS total_kg
FROM fact f JOIN dim_pais d ON f.id_pais = d.id_pais
GROUP BY f.ano, f.mes, d.pais
