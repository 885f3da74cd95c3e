-- January to May of 2020 and 2021.
SELECT * FROM trade_lines WHERE coAno BETWEEN 2020 AND 2021 AND coMes BETWEEN 1 AND 5
