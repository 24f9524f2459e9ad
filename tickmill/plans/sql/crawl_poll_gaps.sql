-- Scheduled polls of non-empty watchlists that the crawl archive lacks or holds only in part.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-02-02 00:00:00', TIMESTAMP '2026-03-01 23:59:59',
                                  INTERVAL 5 MINUTE)) AS t
),
grid AS (
    SELECT w.list_id, ticks.t AS poll_ts, len(w.symbols) AS positions
    FROM watchlists w
    JOIN feed_config f ON f.feed = w.feed
    JOIN ticks ON ticks.t >= timezone('UTC', w.created_at)
              AND (w.retired_at IS NULL OR ticks.t < timezone('UTC', w.retired_at))
    WHERE len(w.symbols) > 0
      AND (f.weekdays IS NULL OR list_contains(f.weekdays, isodow(ticks.t)))
      AND (f.first_hour IS NULL OR hour(ticks.t) >= f.first_hour)
      AND (f.last_hour IS NULL OR hour(ticks.t) <= f.last_hour)
),
requests AS (
    SELECT list_id, pos, timezone('UTC', poll_ts) AS poll_ts,
           bool_or(coalesce(http_status = 200 AND html IS NOT NULL, false)) AS ok
    FROM quote_pages
    GROUP BY list_id, pos, timezone('UTC', poll_ts)
),
polls AS (
    SELECT list_id, poll_ts, count(DISTINCT pos) AS fetched,
           count(DISTINCT pos) FILTER (WHERE ok) AS usable
    FROM requests GROUP BY list_id, poll_ts
)
SELECT g.list_id, g.poll_ts, CAST(g.positions AS INTEGER) AS positions,
       CAST(coalesce(p.fetched, 0) AS INTEGER) AS fetched,
       CAST(coalesce(p.usable, 0) AS INTEGER) AS usable,
       CASE WHEN coalesce(p.fetched, 0) = 0 THEN 'absent' ELSE 'incomplete' END AS status
FROM grid g LEFT JOIN polls p ON p.list_id = g.list_id AND p.poll_ts = g.poll_ts
WHERE coalesce(p.fetched, 0) = 0 OR coalesce(p.usable, 0) < g.positions
