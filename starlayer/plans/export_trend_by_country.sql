-- Yearly value trend per country, missing years counting as zero.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
span AS (SELECT MIN(coAno) AS lo, MAX(coAno) AS hi FROM x),
years AS (SELECT CAST(range AS INTEGER) AS yr FROM span, range(span.lo, span.hi + 1)),
countries AS (SELECT DISTINCT noPaispt FROM x WHERE noPaispt IS NOT NULL),
yv AS (SELECT noPaispt, coAno, SUM(vlFob) AS fob FROM x WHERE noPaispt IS NOT NULL GROUP BY ALL),
grid AS (SELECT c.noPaispt, y.yr, CAST(COALESCE(v.fob, 0) AS DOUBLE) AS y
         FROM countries c CROSS JOIN years y LEFT JOIN yv v ON v.noPaispt = c.noPaispt AND v.coAno = y.yr)
SELECT noPaispt,
       CASE WHEN COUNT(*) > 1 THEN regr_slope(y, yr) END AS slope,
       CASE WHEN COUNT(*) > 1 THEN regr_intercept(y, yr) END AS intercept,
       AVG(y) AS mean_fob, CAST(COUNT(*) AS INTEGER) AS n_years
FROM grid GROUP BY noPaispt
