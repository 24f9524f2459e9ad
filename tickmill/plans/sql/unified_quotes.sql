-- Both price tables as one quote table.
SELECT 'coin' AS feed, id, coin AS name, price, CAST(NULL AS DECIMAL(31,16)) AS previous_close, date
FROM coin_records
UNION ALL
SELECT 'stock' AS feed, id, stock AS name, price, previous_close, date
FROM stock_records
