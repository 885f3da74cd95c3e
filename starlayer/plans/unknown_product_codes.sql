-- Delivered (code, year) pairs outside every catalogue validity range.
WITH p AS (SELECT coNcm, TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS year, COUNT(*) AS n_rows FROM export_records WHERE coNcm IS NOT NULL GROUP BY ALL)
SELECT p.coNcm, p.year, EXISTS (SELECT 1 FROM ncm_products c WHERE c.coNcm = p.coNcm) AS known_code, p.n_rows
FROM p
WHERE NOT EXISTS (SELECT 1 FROM ncm_products c WHERE c.coNcm = p.coNcm AND c.startYear <= p.year
                  AND (c.endYear IS NULL OR p.year <= c.endYear))
