-- Longest run of consecutive active months per country, earliest among equals.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
a AS (SELECT DISTINCT noPaispt, coAno * 12 + coMes - 1 AS m FROM x WHERE noPaispt IS NOT NULL),
i AS (SELECT noPaispt, m, m - row_number() OVER (PARTITION BY noPaispt ORDER BY m) AS isl FROM a),
r AS (SELECT noPaispt, MIN(m) AS s, MAX(m) AS e, COUNT(*) AS len FROM i GROUP BY noPaispt, isl),
b AS (SELECT *, row_number() OVER (PARTITION BY noPaispt ORDER BY len DESC, s) AS k FROM r)
SELECT noPaispt, CAST(len AS INTEGER) AS streak_months,
       CAST(s // 12 AS INTEGER) AS start_year, CAST(s % 12 + 1 AS INTEGER) AS start_month,
       CAST(e // 12 AS INTEGER) AS end_year, CAST(e % 12 + 1 AS INTEGER) AS end_month
FROM b WHERE k = 1
