-- Every page request of every scheduled poll: one per watchlist position and tick.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-02-02 00:00:00', TIMESTAMP '2026-03-01 23:59:59',
                                  INTERVAL 5 MINUTE)) AS t
),
grid AS (
    SELECT w.list_id, w.feed, w.symbols, ticks.t AS poll_ts
    FROM watchlists w
    JOIN feed_config f ON f.feed = w.feed
    JOIN ticks ON ticks.t >= timezone('UTC', w.created_at)
              AND (w.retired_at IS NULL OR ticks.t < timezone('UTC', w.retired_at))
    WHERE (f.weekdays IS NULL OR list_contains(f.weekdays, isodow(ticks.t)))
      AND (f.first_hour IS NULL OR hour(ticks.t) >= f.first_hour)
      AND (f.last_hour IS NULL OR hour(ticks.t) <= f.last_hour)
),
entries AS (
    SELECT list_id, feed, poll_ts, unnest(symbols) AS symbol,
           generate_subscripts(symbols, 1) - 1 AS pos
    FROM grid
)
SELECT e.list_id, e.poll_ts, CAST(e.pos AS INTEGER) AS pos, e.symbol, f.base_url || e.symbol AS url
FROM entries e JOIN feed_config f ON f.feed = e.feed
