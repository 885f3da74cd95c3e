-- The desc_item dimension: distinct values numbered 1..N, NULL first, then by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY desc_item NULLS FIRST) AS INTEGER) AS id_desc_item, desc_item
FROM (SELECT DISTINCT noNcmpt AS desc_item FROM export_records)
