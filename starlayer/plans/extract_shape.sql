-- Rows and columns per extract run, and its first landing time.
SELECT extract_id, COUNT(*) AS n_rows, CAST(13 AS INTEGER) AS n_cols, MIN(loaded_at) AS first_loaded_at
FROM export_records GROUP BY extract_id
