-- Silver: raw extract rows renamed, years and months as integers, measures as 32-bit floats.
  SELECT TRY_CAST(regexp_extract(coAno, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS ano,
         TRY_CAST(regexp_extract(coMes, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS mes,
         coNcm AS cod_ncm, noNcmpt AS desc_item, noUf AS uf_origem, noPaispt AS pais,
         noBlocopt AS bloco_economico, noVia AS via, noUrf AS urf,
         TRY_CAST(regexp_extract(vlFob, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS valor_fob_us,
         TRY_CAST(regexp_extract(kgLiquido, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS FLOAT) AS kgLiquido,
         extract_id, loaded_at
  FROM export_records
