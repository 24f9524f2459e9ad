-- coin_records without the later copies of rows equal in coin, price and date.
SELECT id, coin, price, date
FROM (SELECT *, row_number() OVER (PARTITION BY coin, price, date ORDER BY id) AS rn FROM coin_records)
WHERE rn = 1
