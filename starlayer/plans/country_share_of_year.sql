-- Each country's share of its year's export value.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(year_fob AS BIGINT) AS year_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
t AS (SELECT coAno, noPaispt, SUM(vlFob) AS total_fob FROM x GROUP BY coAno, noPaispt)
SELECT coAno, noPaispt, total_fob, SUM(total_fob) OVER (PARTITION BY coAno) AS year_fob,
       CASE WHEN SUM(total_fob) OVER (PARTITION BY coAno) <> 0
            THEN CAST(total_fob AS DOUBLE) / CAST(SUM(total_fob) OVER (PARTITION BY coAno) AS DOUBLE) END AS share
FROM t
)
