-- Share of exported weight per transport mode within each customs office.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_kg AS BIGINT) AS total_kg, CAST(office_kg AS BIGINT) AS office_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
t AS (SELECT noUrf, noVia, COALESCE(SUM(kgLiquido), 0) AS total_kg, COUNT(*) AS n_lines FROM x GROUP BY noUrf, noVia)
SELECT noUrf, noVia, total_kg, SUM(total_kg) OVER (PARTITION BY noUrf) AS office_kg,
       CASE WHEN SUM(total_kg) OVER (PARTITION BY noUrf) <> 0
            THEN CAST(total_kg AS DOUBLE) / CAST(SUM(total_kg) OVER (PARTITION BY noUrf) AS DOUBLE) END AS share_kg,
       n_lines
FROM t
)
