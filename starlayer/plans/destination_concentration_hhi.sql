-- Sum of squared destination shares per heading and year.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
c AS (SELECT substr(coNcm, 1, 4) AS heading, coAno, noPaispt, SUM(vlFob) AS s FROM x GROUP BY ALL),
h AS (SELECT heading, coAno, SUM(s) AS total_fob, COUNT(*) AS n_countries FROM c GROUP BY heading, coAno)
SELECT h.heading, h.coAno, h.total_fob, h.n_countries,
       CASE WHEN h.total_fob <> 0 THEN SUM(POWER(CAST(c.s AS DOUBLE) / CAST(h.total_fob AS DOUBLE), 2)) END AS hhi
FROM h JOIN c ON c.heading = h.heading AND c.coAno = h.coAno
GROUP BY h.heading, h.coAno, h.total_fob, h.n_countries
)
