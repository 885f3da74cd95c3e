-- The bloco_economico dimension: distinct values numbered 1..N, NULL first, then by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY bloco_economico NULLS FIRST) AS INTEGER) AS id_bloco_economico, bloco_economico
FROM (SELECT DISTINCT noBlocopt AS bloco_economico FROM export_records)
