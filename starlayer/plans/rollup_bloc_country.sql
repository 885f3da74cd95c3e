-- Country, bloc and year levels of yearly totals.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT coAno, 2 AS level, noBlocopt, noPaispt, SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg FROM x GROUP BY coAno, noBlocopt, noPaispt
UNION ALL
SELECT coAno, 1, noBlocopt, NULL, SUM(vlFob), SUM(kgLiquido) FROM x GROUP BY coAno, noBlocopt
UNION ALL
SELECT coAno, 0, NULL, NULL, SUM(vlFob), SUM(kgLiquido) FROM x GROUP BY coAno
)
