-- Export lines, every copy kept.
SELECT * FROM trade_lines WHERE flow = 1
