-- Per raw column: rows, NULLs, distinct values, lengths in code points, and blank texts.
SELECT 'coAno' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(coAno) AS n_null, COUNT(DISTINCT coAno) AS n_distinct, CAST(MIN(length(coAno)) AS INTEGER) AS min_length, CAST(MAX(length(coAno)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(coAno, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'coMes' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(coMes) AS n_null, COUNT(DISTINCT coMes) AS n_distinct, CAST(MIN(length(coMes)) AS INTEGER) AS min_length, CAST(MAX(length(coMes)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(coMes, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'coNcm' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(coNcm) AS n_null, COUNT(DISTINCT coNcm) AS n_distinct, CAST(MIN(length(coNcm)) AS INTEGER) AS min_length, CAST(MAX(length(coNcm)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(coNcm, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'noNcmpt' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(noNcmpt) AS n_null, COUNT(DISTINCT noNcmpt) AS n_distinct, CAST(MIN(length(noNcmpt)) AS INTEGER) AS min_length, CAST(MAX(length(noNcmpt)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(noNcmpt, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'noUf' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(noUf) AS n_null, COUNT(DISTINCT noUf) AS n_distinct, CAST(MIN(length(noUf)) AS INTEGER) AS min_length, CAST(MAX(length(noUf)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(noUf, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'noPaispt' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(noPaispt) AS n_null, COUNT(DISTINCT noPaispt) AS n_distinct, CAST(MIN(length(noPaispt)) AS INTEGER) AS min_length, CAST(MAX(length(noPaispt)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(noPaispt, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'noBlocopt' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(noBlocopt) AS n_null, COUNT(DISTINCT noBlocopt) AS n_distinct, CAST(MIN(length(noBlocopt)) AS INTEGER) AS min_length, CAST(MAX(length(noBlocopt)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(noBlocopt, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'noVia' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(noVia) AS n_null, COUNT(DISTINCT noVia) AS n_distinct, CAST(MIN(length(noVia)) AS INTEGER) AS min_length, CAST(MAX(length(noVia)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(noVia, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'noUrf' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(noUrf) AS n_null, COUNT(DISTINCT noUrf) AS n_distinct, CAST(MIN(length(noUrf)) AS INTEGER) AS min_length, CAST(MAX(length(noUrf)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(noUrf, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'vlFob' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(vlFob) AS n_null, COUNT(DISTINCT vlFob) AS n_distinct, CAST(MIN(length(vlFob)) AS INTEGER) AS min_length, CAST(MAX(length(vlFob)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(vlFob, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'kgLiquido' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(kgLiquido) AS n_null, COUNT(DISTINCT kgLiquido) AS n_distinct, CAST(MIN(length(kgLiquido)) AS INTEGER) AS min_length, CAST(MAX(length(kgLiquido)) AS INTEGER) AS max_length, COUNT(*) FILTER (WHERE regexp_matches(kgLiquido, '^\s*$')) AS n_blank FROM export_records
UNION ALL
SELECT 'extract_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(extract_id) AS n_null, COUNT(DISTINCT extract_id) AS n_distinct, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length, CAST(NULL AS BIGINT) AS n_blank FROM export_records
UNION ALL
SELECT 'loaded_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(loaded_at) AS n_null, COUNT(DISTINCT loaded_at) AS n_distinct, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length, CAST(NULL AS BIGINT) AS n_blank FROM export_records
