-- Exact median (linear interpolation) of line unit values per code and year.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT coNcm, coAno, quantile_cont(CAST(vlFob AS DOUBLE) / CAST(kgLiquido AS DOUBLE), 0.5) AS median_unit_value,
       COUNT(*) AS n_lines
FROM x WHERE kgLiquido > 0 GROUP BY coNcm, coAno
