-- NULL star attributes per extract run and the rows the fact will drop.
SELECT extract_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE noUrf IS NULL) AS null_urf, COUNT(*) FILTER (WHERE noUf IS NULL) AS null_uf,
       COUNT(*) FILTER (WHERE noBlocopt IS NULL) AS null_bloco, COUNT(*) FILTER (WHERE noVia IS NULL) AS null_via,
       COUNT(*) FILTER (WHERE noPaispt IS NULL) AS null_pais, COUNT(*) FILTER (WHERE noNcmpt IS NULL) AS null_desc,
       COUNT(*) FILTER (WHERE noUrf IS NULL OR noUf IS NULL OR noBlocopt IS NULL OR noVia IS NULL
                          OR noPaispt IS NULL OR noNcmpt IS NULL) AS rows_dropped
FROM export_records GROUP BY extract_id
