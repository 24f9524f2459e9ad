-- One bar per stock and UTC day; rows equal in stock, price, previous_close and date count once.
WITH rows AS (
    SELECT stock, price, previous_close, date, min(id) AS id
    FROM stock_records WHERE stock IS NOT NULL AND price IS NOT NULL
    GROUP BY stock, price, previous_close, date
)
SELECT stock, CAST(date AS DATE) AS day,
       arg_min(price, (date, id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (date, id)) AS close,
       arg_min(previous_close, (date, id)) AS previous_close, count(*) AS n
FROM rows
GROUP BY stock, CAST(date AS DATE)
