-- Exports minus imports per partner country and year, each line id once.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(export_fob AS BIGINT) AS export_fob, CAST(import_fob AS BIGINT) AS import_fob, CAST(balance AS BIGINT) AS balance) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow IN (1, 2))
SELECT coAno, noPaispt,
       COALESCE(SUM(CASE WHEN flow = 1 THEN vlFob END), 0) AS export_fob,
       COALESCE(SUM(CASE WHEN flow = 2 THEN vlFob END), 0) AS import_fob,
       COALESCE(SUM(CASE WHEN flow = 1 THEN vlFob END), 0) - COALESCE(SUM(CASE WHEN flow = 2 THEN vlFob END), 0) AS balance
FROM x GROUP BY coAno, noPaispt
)
