-- Completion factors from a triangle of shipment months by months until registration.
WITH x AS (SELECT DISTINCT ON (line_id) coAno * 12 + coMes - 1 AS m, vlFob, CAST(registered_at AS TIMESTAMP) AS r FROM trade_lines WHERE flow = 1),
b AS (SELECT MIN(m) AS f, MAX(m) AS l FROM x),
ms AS (SELECT unnest(range(f, l + 1)) AS m FROM b),
c AS (
  SELECT ms.m, a.a, COALESCE(SUM(x.vlFob) FILTER (year(x.r) * 12 + month(x.r) - 1 <= ms.m + a.a), 0) AS c
  FROM ms CROSS JOIN b CROSS JOIN (SELECT m - f AS a FROM ms, b) a LEFT JOIN x ON x.m = ms.m WHERE ms.m + a.a <= b.l GROUP BY ALL
),
f AS (SELECT p.a, COALESCE(SUM(q.c) / NULLIF(SUM(p.c), 0), 1) AS f FROM c p JOIN c q ON q.m = p.m AND q.a = p.a + 1 GROUP BY p.a)
SELECT CAST(c.m // 12 AS INTEGER) AS coAno, CAST(c.m % 12 + 1 AS INTEGER) AS coMes, CAST(c.c AS BIGINT) AS known_fob,
       COALESCE((SELECT product(f.f) FROM f WHERE f.a >= c.a), 1) AS completion_factor,
       c.c * COALESCE((SELECT product(f.f) FROM f WHERE f.a >= c.a), 1) AS estimated_fob,
       CAST(COALESCE((SELECT SUM(vlFob) FROM x WHERE x.m = c.m), 0) AS BIGINT) AS final_fob
FROM c, b WHERE c.m + c.a = b.l
