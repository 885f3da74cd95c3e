-- Country keys in order of first landing, then run id, then NULL first and byte order.
WITH f AS (SELECT noPaispt AS pais, MIN(loaded_at) AS first_loaded_at FROM export_records GROUP BY noPaispt),
g AS (SELECT f.pais, f.first_loaded_at, MIN(e.extract_id) AS first_extract_id
      FROM f JOIN export_records e ON e.noPaispt IS NOT DISTINCT FROM f.pais AND e.loaded_at = f.first_loaded_at
      GROUP BY f.pais, f.first_loaded_at)
SELECT CAST(row_number() OVER (ORDER BY first_loaded_at, first_extract_id, pais NULLS FIRST) AS INTEGER) AS id_pais,
       pais, first_loaded_at, first_extract_id
FROM g
