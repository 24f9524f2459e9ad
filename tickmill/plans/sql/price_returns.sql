-- Log return between consecutive series rows of each coin.
WITH series AS (
    SELECT coin, date, arg_max(price, id) AS price
    FROM coin_records WHERE coin IS NOT NULL AND price IS NOT NULL
    GROUP BY coin, date
),
linked AS (
    SELECT coin, date, price,
           lag(date) OVER (PARTITION BY coin ORDER BY date) AS prev_date,
           lag(price) OVER (PARTITION BY coin ORDER BY date) AS prev_price
    FROM series
)
SELECT coin, date, prev_date, (epoch_us(date) - epoch_us(prev_date)) / 1e6 AS seconds,
       CASE WHEN price > 0 AND prev_price > 0
            THEN ln(CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE)) END AS ret
FROM linked WHERE prev_date IS NOT NULL
