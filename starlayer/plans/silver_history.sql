-- For every first day of a month, silver is made anew from the runs that had landed before it.
WITH r AS (SELECT DISTINCT * FROM export_records),
t AS (
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes, coNcm, noNcmpt, noUf, noPaispt,
         noBlocopt AS bloco_economico, noVia, noUrf,
         CAST(TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS DOUBLE) AS v, CAST(TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS DOUBLE) AS k, extract_id, loaded_at
  FROM r
),
g AS (SELECT * EXCLUDE (v, k), SUM(v) AS v, SUM(k) AS k FROM t GROUP BY ALL),
d AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(loaded_at)) + INTERVAL 1 MONTH, date_trunc('month', MAX(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM (SELECT CAST(loaded_at AS TIMESTAMP) AS loaded_at FROM export_records)
),
known AS (
  SELECT as_of, g.* FROM d JOIN g ON CAST(g.loaded_at AS TIMESTAMP) < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, ano, mes, coNcm, noNcmpt, noUf, noPaispt, bloco_economico, noVia, noUrf ORDER BY loaded_at DESC, extract_id DESC) = 1
)
SELECT as_of, ano, mes, bloco_economico, COUNT(*) AS n_keys, SUM(v) AS total_fob, SUM(k) AS total_kg FROM known GROUP BY ALL
