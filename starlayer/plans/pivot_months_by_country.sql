-- Monthly value per country and year in twelve columns plus the year total.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(m01 AS BIGINT) AS m01, CAST(m02 AS BIGINT) AS m02, CAST(m03 AS BIGINT) AS m03, CAST(m04 AS BIGINT) AS m04, CAST(m05 AS BIGINT) AS m05, CAST(m06 AS BIGINT) AS m06, CAST(m07 AS BIGINT) AS m07, CAST(m08 AS BIGINT) AS m08, CAST(m09 AS BIGINT) AS m09, CAST(m10 AS BIGINT) AS m10, CAST(m11 AS BIGINT) AS m11, CAST(m12 AS BIGINT) AS m12, CAST(year_fob AS BIGINT) AS year_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT noPaispt, coAno,
       SUM(CASE WHEN coMes = 1 THEN vlFob END) AS m01,
       SUM(CASE WHEN coMes = 2 THEN vlFob END) AS m02,
       SUM(CASE WHEN coMes = 3 THEN vlFob END) AS m03,
       SUM(CASE WHEN coMes = 4 THEN vlFob END) AS m04,
       SUM(CASE WHEN coMes = 5 THEN vlFob END) AS m05,
       SUM(CASE WHEN coMes = 6 THEN vlFob END) AS m06,
       SUM(CASE WHEN coMes = 7 THEN vlFob END) AS m07,
       SUM(CASE WHEN coMes = 8 THEN vlFob END) AS m08,
       SUM(CASE WHEN coMes = 9 THEN vlFob END) AS m09,
       SUM(CASE WHEN coMes = 10 THEN vlFob END) AS m10,
       SUM(CASE WHEN coMes = 11 THEN vlFob END) AS m11,
       SUM(CASE WHEN coMes = 12 THEN vlFob END) AS m12,
       SUM(vlFob) AS year_fob
FROM x GROUP BY noPaispt, coAno
)
