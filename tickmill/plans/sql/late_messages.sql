-- Messages stamped more than ten minutes before the latest timestamp at a lower offset.
WITH msgs AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages
),
prior AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM msgs
)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM prior
WHERE prior_max IS NOT NULL AND epoch_us(prior_max) - epoch_us("timestamp") > 600000000
