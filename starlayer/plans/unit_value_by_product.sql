-- Weighted price per kilogram per product and month over lines with positive weight.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT coNcm, coAno, coMes, SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg,
       CAST(SUM(vlFob) AS DOUBLE) / CAST(SUM(kgLiquido) AS DOUBLE) AS unit_value, COUNT(*) AS n_lines
FROM x WHERE kgLiquido > 0 GROUP BY coNcm, coAno, coMes
)
