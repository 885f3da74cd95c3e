-- Mean value of each calendar month over the period's years against the mean month, per heading.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
span AS (SELECT MIN(coAno * 12 + coMes - 1) AS lo, MAX(coAno * 12 + coMes - 1) AS hi FROM x),
cal AS (SELECT range % 12 + 1 AS coMes FROM span, range(span.lo, span.hi + 1)),
per_month AS (SELECT coMes, COUNT(*) AS n_years FROM cal GROUP BY coMes),
h AS (SELECT DISTINCT substr(coNcm, 1, 4) AS heading FROM x),
grid AS (SELECT h.heading, CAST(m.range AS INTEGER) AS coMes FROM h, range(1, 13) m),
s AS (SELECT substr(coNcm, 1, 4) AS heading, coMes, SUM(vlFob) AS s FROM x GROUP BY ALL),
tot AS (SELECT heading, SUM(s) AS total FROM s GROUP BY heading)
SELECT g.heading, g.coMes,
       CASE WHEN tot.total <> 0 AND pm.n_years > 0
            THEN (CAST(COALESCE(s.s, 0) AS DOUBLE) / pm.n_years) / (CAST(tot.total AS DOUBLE) / (SELECT hi - lo + 1 FROM span)) END AS seasonal_index
FROM grid g JOIN tot ON tot.heading = g.heading
LEFT JOIN s ON s.heading = g.heading AND s.coMes = g.coMes
LEFT JOIN per_month pm ON pm.coMes = g.coMes
