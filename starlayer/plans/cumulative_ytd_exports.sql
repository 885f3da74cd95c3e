-- Year-to-date running value per country, restarting each January.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(month_fob AS BIGINT) AS month_fob, CAST(ytd_fob AS BIGINT) AS ytd_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
m AS (SELECT noPaispt, coAno, coMes, SUM(vlFob) AS month_fob FROM x GROUP BY ALL)
SELECT a.noPaispt, a.coAno, a.coMes, a.month_fob, SUM(b.month_fob) AS ytd_fob
FROM m a JOIN m b ON a.noPaispt IS NOT DISTINCT FROM b.noPaispt AND a.coAno = b.coAno AND b.coMes <= a.coMes
GROUP BY a.noPaispt, a.coAno, a.coMes, a.month_fob
)
