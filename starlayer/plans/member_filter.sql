-- Fresh or frozen beef codes carried by sea or air.
SELECT * FROM trade_lines
WHERE coNcm IN (SELECT coNcm FROM ncm_products WHERE coSh4 IN ('0201', '0202'))
  AND noVia IN ('MARÍTIMA', 'AÉREA')
