-- Rows and value per silver month that reach the fact or are dropped by its inner joins.
WITH s AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, CAST(TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS DOUBLE) AS fob,
         (noUrf IS NOT NULL AND noUf IS NOT NULL AND noBlocopt IS NOT NULL AND noVia IS NOT NULL
          AND noPaispt IS NOT NULL AND noNcmpt IS NOT NULL) AS reach
  FROM export_records
)
SELECT ano, mes, COUNT(*) AS silver_rows, COUNT(*) FILTER (WHERE reach) AS fact_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE reach) AS dropped_rows,
       COALESCE(SUM(fob), 0) AS silver_fob, COALESCE(SUM(fob) FILTER (WHERE reach), 0) AS fact_fob,
       COALESCE(SUM(fob), 0) - COALESCE(SUM(fob) FILTER (WHERE reach), 0) AS dropped_fob
FROM s GROUP BY ano, mes
