-- Countries delivered under two or more blocs, with the catalogue's bloc count.
WITH r AS (SELECT noPaispt, noBlocopt FROM export_records WHERE noPaispt IS NOT NULL AND noBlocopt IS NOT NULL),
c AS (SELECT noPaispt, COUNT(DISTINCT noBlocopt) AS n_blocs, list_sort(list(DISTINCT noBlocopt)) AS blocs, COUNT(*) AS n_rows
      FROM r GROUP BY noPaispt HAVING COUNT(DISTINCT noBlocopt) >= 2),
k AS (SELECT noPaispt, COUNT(DISTINCT noBlocopt) AS catalog_blocs FROM partner_countries GROUP BY noPaispt)
SELECT c.noPaispt, c.n_blocs, c.blocs, c.n_rows, COALESCE(k.catalog_blocs, 0) AS catalog_blocs
FROM c LEFT JOIN k ON k.noPaispt = c.noPaispt
