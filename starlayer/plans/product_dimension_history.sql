-- Products by code with the years each description was in force.
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines WHERE flow = 1),
c AS (SELECT coNcm, coAno, noNcmpt, COUNT(*) AS n FROM x WHERE noNcmpt IS NOT NULL GROUP BY ALL),
y AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY coNcm, coAno ORDER BY n DESC, encode(noNcmpt)) = 1),
s AS (SELECT *, lag(noNcmpt) OVER (PARTITION BY coNcm ORDER BY coAno) AS was FROM y),
v AS (SELECT * FROM s WHERE was IS DISTINCT FROM noNcmpt)
SELECT CAST(row_number() OVER (ORDER BY encode(coNcm), coAno) AS INTEGER) AS id_produto, coNcm AS cod_ncm,
       noNcmpt AS desc_item, coAno AS valid_from,
       lead(coAno) OVER (PARTITION BY coNcm ORDER BY coAno) - 1 AS valid_to
FROM v
