-- Hourly value of 100 put into each watchlist's symbols in equal parts.
WITH rows AS (
    SELECT 'coin' AS feed, coin AS symbol, price, date, id FROM coin_records
    UNION ALL
    SELECT 'stock', left(split_part(stock, '(', -1), length(split_part(stock, '(', -1)) - 1),
           price, date, id
    FROM stock_records
    WHERE ends_with(stock, ')') AND contains(stock, '(') AND length(split_part(stock, '(', -1)) > 1
),
prices AS (
    SELECT feed, symbol, date, CAST(arg_max(price, id) AS DOUBLE) AS price
    FROM rows WHERE symbol IS NOT NULL AND price > 0 GROUP BY ALL
),
spans AS (
    SELECT feed, symbol, date_trunc('hour', min(date)) AS first, date_trunc('hour', max(date)) AS last
    FROM prices GROUP BY ALL
),
members AS (
    SELECT DISTINCT list_id, feed, symbol, first, last
    FROM (SELECT list_id, feed, unnest(symbols) AS symbol FROM watchlists) JOIN spans USING (feed, symbol)
),
lists AS (
    SELECT list_id, feed, max(first) AS base, max(last) AS last, count(*) AS members
    FROM members GROUP BY ALL
),
grid AS (
    SELECT list_id, feed, base, members,
           CAST(unnest(generate_series(base, last, INTERVAL 1 HOUR)) AS TIMESTAMP) AS hour
    FROM lists
),
points AS (
    SELECT g.*, m.symbol, g.hour + INTERVAL 1 HOUR AS until FROM grid g JOIN members m USING (list_id, feed)
),
valued AS (
    SELECT q.list_id, q.feed, q.symbol, q.base, q.hour, q.members, p.price
    FROM points q ASOF JOIN prices p ON q.feed = p.feed AND q.symbol = p.symbol AND q.until > p.date
)
SELECT v.list_id, v.hour, CAST(v.members AS INTEGER) AS members, 100 * avg(v.price / b.price) AS value
FROM valued v
JOIN valued b ON b.list_id = v.list_id AND b.feed = v.feed AND b.symbol = v.symbol AND b.hour = b.base
GROUP BY v.list_id, v.hour, v.members
