-- The fetch each request uses: latest usable one, else latest of any status.
WITH fetches AS (
    SELECT DISTINCT fetch_id, list_id, pos, poll_ts, url, fetched_at, http_status,
           coalesce(http_status = 200 AND html IS NOT NULL, false) AS ok
    FROM quote_pages
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY list_id, pos, poll_ts
                              ORDER BY ok DESC, fetched_at DESC, fetch_id DESC) AS rn,
           bool_or(ok) OVER (PARTITION BY list_id, pos, poll_ts) AS usable,
           count(*) OVER (PARTITION BY list_id, pos, poll_ts) AS attempts
    FROM fetches
)
SELECT list_id, pos, poll_ts, fetch_id, url, fetched_at, http_status, usable, attempts
FROM ranked
WHERE rn = 1
