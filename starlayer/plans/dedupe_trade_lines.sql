-- One row per line id.
SELECT DISTINCT ON (line_id) * FROM trade_lines
