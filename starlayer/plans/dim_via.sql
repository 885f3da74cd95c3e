-- The via dimension: distinct values numbered 1..N, NULL first, then by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY via NULLS FIRST) AS INTEGER) AS id_via, via
FROM (SELECT DISTINCT noVia AS via FROM export_records)
