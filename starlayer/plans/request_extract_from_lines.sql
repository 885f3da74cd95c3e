-- The 2023 beef-export request computed from lines, every column as delivered text.
WITH x AS (
  SELECT DISTINCT ON (line_id) * FROM trade_lines
  WHERE flow = 1 AND coAno BETWEEN 2023 AND 2023 AND coMes BETWEEN 1 AND 12
    AND coNcm IN (SELECT coNcm FROM ncm_products WHERE coSh4 IN ('0201', '0202', '0206'))
)
SELECT CAST(coAno AS VARCHAR) AS coAno, lpad(CAST(coMes AS VARCHAR), 2, '0') AS coMes,
       coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf,
       CAST(SUM(vlFob) AS VARCHAR) AS vlFob, CAST(SUM(kgLiquido) AS VARCHAR) AS kgLiquido
FROM x GROUP BY coAno, coMes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf
