-- Hourly bars per coin; rows equal in coin, price and date count once (lowest id kept).
WITH rows AS (
    SELECT coin, price, date, min(id) AS id
    FROM coin_records WHERE coin IS NOT NULL AND price IS NOT NULL
    GROUP BY coin, price, date
)
SELECT coin, date_trunc('hour', date) AS hour,
       arg_min(price, (date, id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (date, id)) AS close, count(*) AS n
FROM rows
GROUP BY coin, date_trunc('hour', date)
