-- Runs of missing offsets between the lowest and highest offset of each partition.
WITH offsets AS (
    SELECT DISTINCT topic, "partition", "offset" FROM topic_messages
),
linked AS (
    SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
    FROM offsets
)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - "offset" - 1 AS missing
FROM linked
WHERE nxt > "offset" + 1
