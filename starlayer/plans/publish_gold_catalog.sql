-- Row counts of the seven gold tables: the fact (rows with all six attributes) and each dimension.
WITH s AS (SELECT * FROM export_records)
SELECT 'fato' AS table_name, COUNT(*) AS row_count FROM s
 WHERE noUrf IS NOT NULL AND noUf IS NOT NULL AND noBlocopt IS NOT NULL AND noVia IS NOT NULL AND noPaispt IS NOT NULL AND noNcmpt IS NOT NULL
UNION ALL SELECT 'dim_urf', COUNT(*) FROM (SELECT DISTINCT noUrf FROM s)
UNION ALL SELECT 'dim_uf', COUNT(*) FROM (SELECT DISTINCT noUf FROM s)
UNION ALL SELECT 'dim_bloco_economico', COUNT(*) FROM (SELECT DISTINCT noBlocopt FROM s)
UNION ALL SELECT 'dim_via', COUNT(*) FROM (SELECT DISTINCT noVia FROM s)
UNION ALL SELECT 'dim_pais', COUNT(*) FROM (SELECT DISTINCT noPaispt FROM s)
UNION ALL SELECT 'dim_desc_item', COUNT(*) FROM (SELECT DISTINCT noNcmpt FROM s)
