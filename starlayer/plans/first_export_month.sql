-- First month each code reached each country, its value then, and the count of active months.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(first_month_fob AS BIGINT) AS first_month_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
m AS (SELECT noPaispt, coNcm, coAno, coMes, SUM(vlFob) AS fob FROM x WHERE noPaispt IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY noPaispt, coNcm ORDER BY coAno, coMes) AS k,
             COUNT(*) OVER (PARTITION BY noPaispt, coNcm) AS n_months FROM m)
SELECT noPaispt, coNcm, coAno AS first_year, coMes AS first_month, fob AS first_month_fob, n_months
FROM r WHERE k = 1
)
