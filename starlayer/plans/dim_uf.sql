-- The uf_origem dimension: distinct values numbered 1..N, NULL first, then by UTF-8 bytes.
SELECT CAST(row_number() OVER (ORDER BY uf_origem NULLS FIRST) AS INTEGER) AS id_uf_origem, uf_origem
FROM (SELECT DISTINCT noUf AS uf_origem FROM export_records)
