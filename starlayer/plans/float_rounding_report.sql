-- Plain decimal measure texts whose value changes as a 32-bit float.
WITH t AS (
  SELECT 'vlFob' AS column_name, vlFob AS raw_text FROM export_records WHERE vlFob IS NOT NULL
  UNION ALL SELECT 'kgLiquido', kgLiquido FROM export_records WHERE kgLiquido IS NOT NULL
),
g AS (SELECT column_name, raw_text, COUNT(*) AS n_rows,
             regexp_extract(raw_text, '^\s*([+-]?\d+(?:\.\d*)?)\s*$', 1) AS num FROM t GROUP BY column_name, raw_text),
v AS (SELECT *, TRY_CAST(num AS DECIMAL(38,6)) AS exact_value, CAST(TRY_CAST(num AS FLOAT) AS DOUBLE) AS float_value FROM g WHERE num <> '')
SELECT column_name, raw_text, exact_value, float_value, abs(CAST(exact_value AS DOUBLE) - float_value) AS abs_error, n_rows
FROM v WHERE exact_value IS NOT NULL AND float_value IS NOT NULL AND CAST(exact_value AS DOUBLE) <> float_value
