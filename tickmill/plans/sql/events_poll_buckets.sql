-- Events per five-minute bucket aligned to the hour.
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
       count(*) AS events,
       min(event_id) AS first_event_id,
       count(DISTINCT event_type) AS symbols
FROM events
WHERE ts IS NOT NULL
GROUP BY 1
