-- Raw rows with text that does not convert, one row per failing column.
SELECT *, 'coAno' AS failed_column, coAno AS failed_text FROM export_records WHERE coAno IS NOT NULL AND TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) IS NULL
UNION ALL
SELECT *, 'coMes', coMes FROM export_records WHERE coMes IS NOT NULL AND TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) IS NULL
UNION ALL
SELECT *, 'vlFob', vlFob FROM export_records WHERE vlFob IS NOT NULL AND TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) IS NULL
UNION ALL
SELECT *, 'kgLiquido', kgLiquido FROM export_records WHERE kgLiquido IS NOT NULL AND TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) IS NULL
