-- Each destination's month of largest lasting change, every possible break tried in turn.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
t AS (SELECT noPaispt, coAno * 12 + coMes - 1 AS m, vlFob FROM x),
months AS (SELECT unnest(range(MIN(m), MAX(m) + 1)) AS m FROM t),
s AS (
  SELECT c.noPaispt, months.m, CAST(COALESCE(SUM(t.vlFob), 0) AS DOUBLE) AS y
  FROM (SELECT DISTINCT noPaispt FROM t WHERE noPaispt IS NOT NULL) c CROSS JOIN months
  LEFT JOIN t ON t.noPaispt = c.noPaispt AND t.m = months.m GROUP BY ALL
),
b AS (
  SELECT s.noPaispt, months.m AS b, AVG(y) FILTER (s.m < months.m) AS mean_before, AVG(y) FILTER (s.m >= months.m) AS mean_after,
         VAR_POP(y) FILTER (s.m < months.m) * COUNT(*) FILTER (s.m < months.m)
         + VAR_POP(y) FILTER (s.m >= months.m) * COUNT(*) FILTER (s.m >= months.m) AS error,
         VAR_POP(y) * COUNT(*) AS whole
  FROM s CROSS JOIN months GROUP BY ALL
  HAVING COUNT(*) FILTER (s.m < months.m) >= 6 AND COUNT(*) FILTER (s.m >= months.m) >= 6 AND MIN(y) < MAX(y)
)
SELECT noPaispt, CAST(b // 12 AS INTEGER) AS break_year, CAST(b % 12 + 1 AS INTEGER) AS break_month,
       mean_before, mean_after, 1 - error / whole AS explained
FROM b QUALIFY row_number() OVER (PARTITION BY noPaispt ORDER BY error, b) = 1
