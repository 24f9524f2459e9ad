-- Series rows more than 20 percent away from the previous price.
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
ratios AS (
    SELECT *, CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS ratio
    FROM linked WHERE prev_date IS NOT NULL AND price > 0 AND prev_price > 0
)
SELECT coin, date, price, prev_date, prev_price, ratio
FROM ratios WHERE ratio > 1.2 OR ratio < 1 / 1.2
