-- Runs, rows and landing times per reported month, with the delay of the first landing.
WITH e AS (SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, extract_id, loaded_at FROM export_records),
g AS (SELECT ano, mes, COUNT(DISTINCT extract_id) AS n_runs, COUNT(*) AS n_rows,
             MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at FROM e GROUP BY ano, mes)
SELECT *, CASE WHEN ano IS NOT NULL AND mes BETWEEN 1 AND 12 THEN
  CAST(floor((epoch_us(first_loaded_at) - epoch_us(make_timestamptz(ano, mes, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH)) / 86400000000.0) AS INTEGER) END AS lag_days
FROM g
