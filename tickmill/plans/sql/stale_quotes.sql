-- Runs of six or more consecutive equal series prices of a coin.
WITH series AS (
    SELECT coin, date, arg_max(price, id) AS price
    FROM coin_records WHERE coin IS NOT NULL AND price IS NOT NULL
    GROUP BY coin, date
),
marked AS (
    SELECT *, CASE WHEN lag(price) OVER (PARTITION BY coin ORDER BY date) = price THEN 0 ELSE 1 END AS start
    FROM series
),
runs AS (
    SELECT *, sum(start) OVER (PARTITION BY coin ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT coin, min(date) AS run_start, max(date) AS run_end, count(*) AS length, any_value(price) AS price
FROM runs GROUP BY coin, run HAVING count(*) >= 6
