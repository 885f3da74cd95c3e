-- New and revised sums of each run against the previous run that delivered the key.
WITH d AS (SELECT DISTINCT * FROM export_records),
s AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano,
         TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes,
         coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf, loaded_at, extract_id,
         SUM(TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) AS fob,
         SUM(TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)) AS kg
  FROM d GROUP BY ALL
),
p AS (
  SELECT *, row_number() OVER w AS n, lag(fob) OVER w AS prev_fob, lag(kg) OVER w AS prev_kg FROM s
  WINDOW w AS (PARTITION BY ano, mes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf ORDER BY loaded_at, extract_id)
)
SELECT ano, mes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf, loaded_at, extract_id,
       CASE WHEN n = 1 THEN 'new' ELSE 'revised' END AS change, prev_fob, fob, prev_kg, kg
FROM p
WHERE n = 1 OR (fob IS NULL) <> (prev_fob IS NULL) OR (kg IS NULL) <> (prev_kg IS NULL)
   OR abs(fob - prev_fob) > 1e-9 * greatest(abs(fob), abs(prev_fob)) OR abs(kg - prev_kg) > 1e-9 * greatest(abs(kg), abs(prev_kg))
