-- Each day's five coins with the largest rise from first to last series price.
WITH series AS (
    SELECT coin, date, arg_max(price, id) AS price
    FROM coin_records WHERE coin IS NOT NULL AND price IS NOT NULL
    GROUP BY coin, date
),
daily AS (
    SELECT coin, CAST(date AS DATE) AS day, arg_min(price, date) AS first_price,
           arg_max(price, date) AS last_price, count(*) AS n
    FROM series GROUP BY coin, CAST(date AS DATE)
),
ranked AS (
    SELECT day, coin, first_price, last_price,
           100 * CAST(last_price - first_price AS DOUBLE) / CAST(first_price AS DOUBLE) AS pct
    FROM daily WHERE n >= 2 AND first_price > 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, coin, first_price, last_price, pct
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY pct DESC, coin) AS rank FROM ranked)
WHERE rank <= 5
