-- Ten largest destinations per year by value; rank counts strictly larger totals, ties kept.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
t AS (SELECT coAno, noPaispt, SUM(vlFob) AS total_fob FROM x WHERE noPaispt IS NOT NULL GROUP BY coAno, noPaispt),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY coAno ORDER BY total_fob DESC) AS INTEGER) AS rank FROM t)
SELECT coAno, noPaispt, total_fob, rank FROM r WHERE rank <= 10
)
