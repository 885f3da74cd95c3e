-- Distinct raw rows with their number of copies.
SELECT *, COUNT(*) AS n_copies FROM export_records GROUP BY ALL
