-- Trailing 24-hour sample standard deviation of log returns at every return row.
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
),
returns AS (
    SELECT coin, date, epoch_us(date) AS t,
           CASE WHEN price > 0 AND prev_price > 0
                THEN ln(CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE)) END AS ret
    FROM linked WHERE prev_date IS NOT NULL
)
SELECT coin, date,
       count(ret) OVER w AS n,
       CASE WHEN count(ret) OVER w >= 2 THEN stddev_samp(ret) OVER w END AS vol
FROM returns
WINDOW w AS (PARTITION BY coin ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
