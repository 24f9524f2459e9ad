-- One request per watchlist position: base URL followed by the symbol.
WITH entries AS (
    SELECT list_id, feed, unnest(symbols) AS symbol,
           generate_subscripts(symbols, 1) - 1 AS pos
    FROM watchlists
)
SELECT e.list_id, e.feed, CAST(e.pos AS INTEGER) AS pos, e.symbol, f.base_url || e.symbol AS url
FROM entries e JOIN feed_config f ON f.feed = e.feed
