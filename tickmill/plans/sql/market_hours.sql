-- Stored stock rows inside the session, Monday to Friday 14:00-21:59 UTC.
SELECT id, stock, date
FROM stock_records
WHERE isodow(date) <= 5 AND hour(date) BETWEEN 14 AND 21
