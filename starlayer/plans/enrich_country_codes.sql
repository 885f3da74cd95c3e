-- Country codes for every destination name used by the lines.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines),
n AS (SELECT noPaispt, COUNT(*) AS n_lines FROM x WHERE noPaispt IS NOT NULL GROUP BY noPaispt),
c AS (SELECT noPaispt, MIN(coPais) AS coPais, COUNT(DISTINCT coPais) AS n_codes FROM partner_countries GROUP BY noPaispt)
SELECT n.noPaispt, c.coPais, COALESCE(c.n_codes, 0) AS n_codes, n.n_lines FROM n LEFT JOIN c ON c.noPaispt = n.noPaispt
