-- Registration delay after the shipment month, bucketed per month and flow.
-- Sums come back as BIGINT, like the Spark columns.
SELECT * REPLACE (CAST(total_fob AS BIGINT) AS total_fob) FROM (
WITH x AS (SELECT DISTINCT ON (line_id) * FROM trade_lines),
l AS (SELECT *, CAST(floor((epoch_us(registered_at) - epoch_us(make_timestamptz(coAno, coMes, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH)) / 86400000000.0) AS BIGINT) AS lag FROM x)
SELECT coAno, coMes, flow,
       CASE WHEN lag < 0 THEN 'in_month' WHEN lag <= 30 THEN '0_30' WHEN lag <= 90 THEN '31_90'
            WHEN lag <= 365 THEN '91_365' ELSE 'over_365' END AS bucket,
       COUNT(*) AS n_lines, SUM(vlFob) AS total_fob
FROM l GROUP BY ALL
)
