-- Latest run's delivered monthly value against the value of the detail lines.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(lines_fob AS BIGINT) AS lines_fob) FROM (
WITH e AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, extract_id, loaded_at, CAST(TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS DOUBLE) AS fob FROM export_records
),
e2 AS (SELECT * FROM e WHERE ano IS NOT NULL AND mes IS NOT NULL),
w AS (SELECT ano, mes, arg_max(extract_id, (loaded_at, extract_id)) AS run FROM e2 GROUP BY ano, mes),
es AS (SELECT e2.ano, e2.mes, COALESCE(SUM(e2.fob), 0) AS extract_fob FROM e2 JOIN w ON e2.ano = w.ano AND e2.mes = w.mes AND e2.extract_id = w.run GROUP BY ALL),
x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
ls AS (SELECT coAno AS ano, coMes AS mes, SUM(vlFob) AS lines_fob FROM x GROUP BY ALL)
SELECT COALESCE(es.ano, ls.ano) AS ano, COALESCE(es.mes, ls.mes) AS mes,
       es.ano IS NOT NULL AS in_extracts, ls.ano IS NOT NULL AS in_lines,
       COALESCE(es.extract_fob, 0) AS extract_fob, COALESCE(ls.lines_fob, 0) AS lines_fob,
       COALESCE(es.extract_fob, 0) - COALESCE(ls.lines_fob, 0) AS diff
FROM es FULL OUTER JOIN ls ON es.ano = ls.ano AND es.mes = ls.mes
)
