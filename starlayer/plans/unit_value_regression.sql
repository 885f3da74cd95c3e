-- Least-squares value-on-weight line per heading.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT substr(coNcm, 1, 4) AS heading,
       CASE WHEN var_pop(kgLiquido) > 0 THEN regr_slope(vlFob, kgLiquido) END AS slope,
       CASE WHEN var_pop(kgLiquido) > 0 THEN regr_intercept(vlFob, kgLiquido) END AS intercept,
       CASE WHEN var_pop(kgLiquido) > 0 AND var_pop(vlFob) > 0 THEN regr_r2(vlFob, kgLiquido) END AS r2,
       COUNT(*) AS n_lines
FROM x WHERE kgLiquido IS NOT NULL GROUP BY 1
