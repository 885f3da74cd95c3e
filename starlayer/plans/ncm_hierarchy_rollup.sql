-- Yearly totals per chapter, heading and full code.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT coAno, 'chapter' AS level, substr(coNcm, 1, 2) AS prefix, SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg FROM x GROUP BY 1, 2, 3
UNION ALL
SELECT coAno, 'heading', substr(coNcm, 1, 4), SUM(vlFob), SUM(kgLiquido) FROM x GROUP BY 1, 2, 3
UNION ALL
SELECT coAno, 'code', coNcm, SUM(vlFob), SUM(kgLiquido) FROM x GROUP BY 1, 2, 3
)
