-- Producer retries: every copy of a (topic, payload, timestamp) after the lowest (partition, offset).
WITH msgs AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value
    FROM topic_messages WHERE value IS NOT NULL
),
grouped AS (
    SELECT *,
           count(*) OVER (PARTITION BY topic, value, "timestamp") AS copies,
           row_number() OVER (PARTITION BY topic, value, "timestamp" ORDER BY "partition", "offset") AS rn,
           first_value("partition") OVER (PARTITION BY topic, value, "timestamp"
                                          ORDER BY "partition", "offset") AS original_partition,
           first_value("offset") OVER (PARTITION BY topic, value, "timestamp"
                                       ORDER BY "partition", "offset") AS original_offset
    FROM msgs
)
SELECT topic, "partition", "offset", original_partition, original_offset, copies
FROM grouped
WHERE copies > 1 AND rn > 1
