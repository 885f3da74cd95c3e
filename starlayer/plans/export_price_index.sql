-- Laspeyres, Paasche and Fisher price indices per heading and year, and the chained index.
WITH RECURSIVE x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
c AS (
  SELECT coNcm, coAno, CAST(SUM(kgLiquido) AS DOUBLE) AS q, SUM(vlFob) / CAST(SUM(kgLiquido) AS DOUBLE) AS p
  FROM x WHERE kgLiquido > 0 GROUP BY ALL
),
m AS (
  SELECT left(b.coNcm, 4) AS heading, b.coAno, COUNT(*) AS n_matched,
         SUM(b.p * a.q) / SUM(a.p * a.q) AS laspeyres, SUM(b.p * b.q) / SUM(a.p * b.q) AS paasche
  FROM c a JOIN c b ON a.coNcm = b.coNcm AND b.coAno = a.coAno + 1 WHERE a.p > 0 AND b.p > 0 GROUP BY ALL
),
h AS (
  SELECT k.heading, k.coAno, COALESCE(n_matched, 0) AS n_matched, laspeyres, paasche, sqrt(laspeyres * paasche) AS fisher,
         k.coAno = MIN(k.coAno) OVER (PARTITION BY k.heading) AS opens
  FROM (SELECT DISTINCT left(coNcm, 4) AS heading, coAno FROM c) k LEFT JOIN m ON m.heading = k.heading AND m.coAno = k.coAno
),
r AS (
  SELECT heading, coAno, CAST(100 AS DOUBLE) AS price_index FROM h WHERE opens
  UNION ALL
  SELECT h.heading, h.coAno, r.price_index * h.fisher FROM r JOIN h ON h.heading = r.heading AND h.coAno = r.coAno + 1
)
SELECT h.heading, h.coAno, n_matched, laspeyres, paasche, fisher, price_index
FROM h LEFT JOIN r ON r.heading = h.heading AND r.coAno = h.coAno
