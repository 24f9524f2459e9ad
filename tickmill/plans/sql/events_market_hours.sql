-- Events inside the stock session: Monday to Friday, UTC hours 14 to 21.
SELECT event_id, ts
FROM events
WHERE ts IS NOT NULL AND isodow(ts) <= 5 AND hour(ts) BETWEEN 14 AND 21
