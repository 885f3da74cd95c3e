-- The urf dimension: distinct values numbered 1..N, NULL first, then by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY urf NULLS FIRST) AS INTEGER) AS id_urf, urf
FROM (SELECT DISTINCT noUrf AS urf FROM export_records)
