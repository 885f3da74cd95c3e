-- Countries with lines in a year but not the previous one (new), or the reverse (lost).
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(prev_fob AS BIGINT) AS prev_fob, CAST(curr_fob AS BIGINT) AS curr_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
span AS (SELECT MIN(coAno) AS lo, MAX(coAno) AS hi FROM x),
y AS (SELECT noPaispt, coAno, SUM(vlFob) AS fob FROM x WHERE noPaispt IS NOT NULL GROUP BY ALL),
years AS (SELECT CAST(range AS INTEGER) AS yr FROM span, range(span.lo + 1, span.hi + 1)),
countries AS (SELECT DISTINCT noPaispt FROM y),
grid AS (SELECT c.noPaispt, years.yr FROM countries c, years),
j AS (
  SELECT g.yr, g.noPaispt, p.fob AS prev_fob, c.fob AS curr_fob
  FROM grid g LEFT JOIN y p ON p.noPaispt = g.noPaispt AND p.coAno = g.yr - 1
              LEFT JOIN y c ON c.noPaispt = g.noPaispt AND c.coAno = g.yr
)
SELECT yr AS coAno, noPaispt, CASE WHEN prev_fob IS NULL THEN 'new' ELSE 'lost' END AS status,
       COALESCE(prev_fob, 0) AS prev_fob, COALESCE(curr_fob, 0) AS curr_fob
FROM j WHERE (prev_fob IS NULL) <> (curr_fob IS NULL)
)
