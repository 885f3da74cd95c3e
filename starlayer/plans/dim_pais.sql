-- The pais dimension: distinct values numbered 1..N, NULL first, then by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY pais NULLS FIRST) AS INTEGER) AS id_pais, pais
FROM (SELECT DISTINCT noPaispt AS pais FROM export_records)
