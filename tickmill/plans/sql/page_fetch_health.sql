-- Fetch outcomes per URL and UTC day of the poll.
WITH fetches AS (
    SELECT DISTINCT fetch_id, url, list_id, pos, poll_ts, http_status, html IS NOT NULL AS has_html
    FROM quote_pages
),
requests AS (
    SELECT url, list_id, pos, poll_ts,
           count(*) AS fetches,
           count(*) FILTER (WHERE http_status = 200 AND has_html) AS ok,
           count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS errors,
           count(*) FILTER (WHERE http_status IS NULL) AS timeouts
    FROM fetches
    GROUP BY ALL
)
SELECT url, CAST(timezone('UTC', poll_ts) AS DATE) AS day,
       sum(fetches)::BIGINT AS fetches, sum(ok)::BIGINT AS ok, sum(errors)::BIGINT AS errors,
       sum(timeouts)::BIGINT AS timeouts, count(*) AS requests,
       count(*) FILTER (WHERE ok = 0) AS failed_requests,
       count(*) FILTER (WHERE fetches >= 2) AS retried_requests
FROM requests
GROUP BY ALL
