-- Per stock and UTC day, when its price changed; the row with the highest id counts for each time.
WITH series AS (
    SELECT stock, date, arg_max(price, id) AS price
    FROM stock_records WHERE stock IS NOT NULL AND price IS NOT NULL
    GROUP BY stock, date
), marked AS (
    SELECT stock, date, coalesce(price <> lag(price) OVER (PARTITION BY stock ORDER BY date), false) AS changed
    FROM series
), pauses AS (
    SELECT stock, date, changed, CASE WHEN changed THEN epoch_us(date) - epoch_us(lag(date) OVER (
        PARTITION BY stock, CAST(date AS DATE), changed ORDER BY date)) END / 60e6 AS pause
    FROM marked
)
SELECT stock, CAST(date AS DATE) AS day, count(*) AS quotes, count(*) FILTER (changed) AS changes,
       min(date) FILTER (changed) AS first_change, max(date) FILTER (changed) AS last_change,
       max(pause) AS longest_pause
FROM pauses
GROUP BY stock, CAST(date AS DATE)
