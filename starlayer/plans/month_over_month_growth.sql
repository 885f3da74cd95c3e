-- Monthly value per country against the previous calendar month (December before January).
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(prev_fob AS BIGINT) AS prev_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
m AS (SELECT noPaispt, coAno, coMes, SUM(vlFob) AS total_fob FROM x GROUP BY ALL)
SELECT a.noPaispt, a.coAno, a.coMes, a.total_fob, b.total_fob AS prev_fob,
       CASE WHEN b.total_fob <> 0 THEN CAST(a.total_fob AS DOUBLE) / CAST(b.total_fob AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON a.noPaispt IS NOT DISTINCT FROM b.noPaispt
 AND b.coAno * 12 + b.coMes = a.coAno * 12 + a.coMes - 1
)
