-- Export lines totalled by year, month and economic bloc.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT coAno, coMes, noBlocopt, SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg, COUNT(*) AS n_lines
FROM x GROUP BY coAno, coMes, noBlocopt
)
