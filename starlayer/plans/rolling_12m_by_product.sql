-- Trailing twelve calendar months of value per product code.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(month_fob AS BIGINT) AS month_fob, CAST(rolling_fob AS BIGINT) AS rolling_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
m AS (SELECT coNcm, coAno, coMes, SUM(vlFob) AS month_fob FROM x GROUP BY ALL)
SELECT a.coNcm, a.coAno, a.coMes, a.month_fob, SUM(b.month_fob) AS rolling_fob
FROM m a JOIN m b ON a.coNcm IS NOT DISTINCT FROM b.coNcm
 AND b.coAno * 12 + b.coMes BETWEEN a.coAno * 12 + a.coMes - 11 AND a.coAno * 12 + a.coMes
GROUP BY a.coNcm, a.coAno, a.coMes, a.month_fob
)
