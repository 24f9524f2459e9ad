-- Every coin's prices on a five-minute grid, the last known price carried into empty ticks.
WITH rows AS (
    SELECT coin, price, date, id, time_bucket(INTERVAL 5 MINUTE, date) AS tick
    FROM coin_records WHERE coin IS NOT NULL AND price IS NOT NULL
),
buckets AS (
    SELECT coin, tick, arg_max(price, (date, id)) AS last_price FROM rows GROUP BY coin, tick
),
spans AS (
    SELECT coin, min(tick) AS lo, max(tick) AS hi FROM buckets GROUP BY coin
),
grid AS (
    SELECT coin, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS tick FROM spans
)
SELECT g.coin, g.tick,
       last_value(b.last_price IGNORE NULLS) OVER (PARTITION BY g.coin ORDER BY g.tick
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       b.last_price IS NULL AS filled
FROM grid g LEFT JOIN buckets b ON b.coin = g.coin AND b.tick = g.tick
