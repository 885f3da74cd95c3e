-- Each line with the catalogue version valid in its year.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines)
SELECT x.line_id, x.coNcm, x.coAno, c.noNcmpt AS catalog_desc, c.noUnid AS unit,
       CASE WHEN x.noNcmpt IS NOT NULL AND c.noNcmpt IS NOT NULL THEN x.noNcmpt = c.noNcmpt END AS desc_matches
FROM x LEFT JOIN ncm_products c ON c.coNcm = x.coNcm AND c.startYear <= x.coAno AND (c.endYear IS NULL OR x.coAno <= c.endYear)
