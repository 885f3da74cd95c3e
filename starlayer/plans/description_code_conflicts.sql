-- Descriptions with several codes and codes with several descriptions.
WITH p AS (SELECT coNcm, noNcmpt, COUNT(*) AS n_rows FROM export_records
           WHERE coNcm IS NOT NULL AND noNcmpt IS NOT NULL GROUP BY ALL),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY noNcmpt) AS cd, COUNT(*) OVER (PARTITION BY coNcm) AS dc FROM p)
SELECT 'shared_description' AS kind, coNcm, noNcmpt, n_rows, cd AS n_partners FROM c WHERE cd >= 2
UNION ALL
SELECT 'split_code', coNcm, noNcmpt, n_rows, dc FROM c WHERE dc >= 2
