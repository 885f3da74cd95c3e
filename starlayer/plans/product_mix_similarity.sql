-- Cosine similarity of destinations' value-by-product-code vectors, every unordered pair.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
v AS (SELECT noPaispt AS c, coNcm AS k, CAST(SUM(vlFob) AS DOUBLE) AS v FROM x WHERE noPaispt IS NOT NULL GROUP BY ALL),
n AS (SELECT c, sqrt(SUM(v * v)) AS norm FROM v GROUP BY c HAVING SUM(v * v) > 0),
pairs AS (SELECT a.c AS ca, b.c AS cb FROM n a JOIN n b ON a.c < b.c),
d AS (SELECT a.c AS ca, b.c AS cb, SUM(a.v * b.v) AS dot, COUNT(*) FILTER (WHERE a.v > 0 AND b.v > 0) AS shared
      FROM v a JOIN v b ON a.k = b.k AND a.c < b.c GROUP BY ALL)
SELECT p.ca AS country_a, p.cb AS country_b, LEAST(1.0, COALESCE(d.dot, 0) / (na.norm * nb.norm)) AS cosine,
       COALESCE(d.shared, 0) AS n_shared_codes
FROM pairs p JOIN n na ON na.c = p.ca JOIN n nb ON nb.c = p.cb LEFT JOIN d ON d.ca = p.ca AND d.cb = p.cb
