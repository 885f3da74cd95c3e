-- On-time export lines (registered at most 90 days after the month following shipment), each line
-- id once, totalled per shipment month and destination.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
t AS (SELECT * FROM x WHERE registered_at <= make_timestamptz(coAno, coMes, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH + INTERVAL 90 DAY)
SELECT coAno, coMes, noPaispt, SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg, COUNT(*) AS n_lines
FROM t GROUP BY coAno, coMes, noPaispt
)
