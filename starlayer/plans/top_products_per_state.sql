-- Five largest product codes per state over the whole period, ties kept.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
t AS (SELECT noUf, coNcm, SUM(vlFob) AS total_fob FROM x WHERE noUf IS NOT NULL GROUP BY noUf, coNcm),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY noUf ORDER BY total_fob DESC) AS INTEGER) AS rank FROM t)
SELECT noUf, coNcm, total_fob, rank FROM r WHERE rank <= 5
)
