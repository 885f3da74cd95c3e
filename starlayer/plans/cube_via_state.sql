-- Every subset of (transport mode, state): both, each alone, and the grand total.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob, CAST(total_kg AS BIGINT) AS total_kg) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1)
SELECT noVia, noUf, false AS via_all, false AS state_all, SUM(vlFob) AS total_fob, SUM(kgLiquido) AS total_kg, COUNT(*) AS n_lines FROM x GROUP BY noVia, noUf
UNION ALL
SELECT noVia, NULL, false, true, SUM(vlFob), SUM(kgLiquido), COUNT(*) FROM x GROUP BY noVia
UNION ALL
SELECT NULL, noUf, true, false, SUM(vlFob), SUM(kgLiquido), COUNT(*) FROM x GROUP BY noUf
UNION ALL
SELECT NULL, NULL, true, true, SUM(vlFob), SUM(kgLiquido), COUNT(*) FROM x
)
