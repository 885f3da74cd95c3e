-- The request computed from lines against each month's latest delivery, side by side.
WITH codes AS (SELECT DISTINCT coNcm FROM ncm_products WHERE coSh4 IN ('0201', '0202', '0206')),
x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1 AND coNcm IN (FROM codes)),
l AS (
  SELECT coAno AS ano, coMes AS mes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf,
         CAST(COALESCE(SUM(vlFob), 0) AS DOUBLE) AS fob, CAST(COALESCE(SUM(kgLiquido), 0) AS DOUBLE) AS kg
  FROM x GROUP BY ALL
),
e AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano,
         TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, *
  FROM export_records
),
w AS (
  SELECT * FROM e WHERE ano IS NOT NULL AND mes IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY ano, mes ORDER BY loaded_at DESC, extract_id DESC) = 1
),
b AS (
  SELECT ano, mes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf,
         COALESCE(SUM(TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)), 0) AS fob,
         COALESCE(SUM(TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)), 0) AS kg
  FROM (SELECT DISTINCT * FROM w WHERE coNcm IN (FROM codes)) GROUP BY ALL
),
u AS (
  SELECT *, 0.0::DOUBLE AS bronze_fob, 0.0::DOUBLE AS bronze_kg, true AS lines, false AS bronze FROM l
  UNION ALL
  SELECT * REPLACE (0.0::DOUBLE AS fob, 0.0::DOUBLE AS kg), fob, kg, false, true FROM b
)
SELECT ano, mes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf, bool_or(lines) AS in_lines, bool_or(bronze) AS in_bronze,
       SUM(fob) AS lines_fob, SUM(bronze_fob) AS bronze_fob, SUM(bronze_fob) - SUM(fob) AS diff_fob,
       SUM(kg) AS lines_kg, SUM(bronze_kg) AS bronze_kg, SUM(bronze_kg) - SUM(kg) AS diff_kg
FROM u GROUP BY ano, mes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf
