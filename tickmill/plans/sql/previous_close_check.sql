-- Scraped previous close of each day against the prior trading day's last stored price.
WITH days AS (
    SELECT stock, CAST(date AS DATE) AS day,
           arg_min(previous_close, (date, id)) FILTER (WHERE previous_close IS NOT NULL) AS scraped_close,
           arg_max(price, (date, id)) FILTER (WHERE price IS NOT NULL) AS last_price
    FROM stock_records WHERE stock IS NOT NULL
    GROUP BY stock, CAST(date AS DATE)
),
linked AS (
    SELECT stock, day, scraped_close,
           lag(day) OVER (PARTITION BY stock ORDER BY day) AS prior_day,
           lag(last_price) OVER (PARTITION BY stock ORDER BY day) AS prior_last
    FROM days
)
SELECT stock, day, prior_day, scraped_close, prior_last AS last_price,
       scraped_close - prior_last AS diff, abs(scraped_close - prior_last) <= 0.01 AS matches
FROM linked WHERE prior_day IS NOT NULL
