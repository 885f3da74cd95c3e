-- Lines whose unit value lies beyond three interquartile ranges of their code and year.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
u AS (SELECT line_id, coNcm, coAno, CAST(vlFob AS DOUBLE) / CAST(kgLiquido AS DOUBLE) AS unit_value FROM x WHERE kgLiquido > 0),
q AS (SELECT coNcm, coAno, quantile_cont(unit_value, 0.25) AS q1, quantile_cont(unit_value, 0.75) AS q3 FROM u GROUP BY ALL)
SELECT u.line_id, u.coNcm, u.coAno, u.unit_value, q.q1, q.q3,
       CASE WHEN u.unit_value < q.q1 - 3 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM u JOIN q ON u.coNcm = q.coNcm AND u.coAno = q.coAno
WHERE u.unit_value < q.q1 - 3 * (q.q3 - q.q1) OR u.unit_value > q.q3 + 3 * (q.q3 - q.q1)
