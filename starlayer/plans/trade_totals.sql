-- Export totals per month and the six attributes.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT coAno, coMes, coNcm, noNcmpt, noUf, noPaispt, noBlocopt, noVia, noUrf,
       SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg, COUNT(DISTINCT line_id) AS n_lines
FROM x GROUP BY ALL
)
