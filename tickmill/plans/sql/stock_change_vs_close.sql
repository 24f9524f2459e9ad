-- Change of each stock quote against its scraped previous close.
SELECT id, stock, date, price - previous_close AS change,
       100 * CAST(price - previous_close AS DOUBLE) / CAST(previous_close AS DOUBLE) AS pct
FROM stock_records
WHERE price IS NOT NULL AND previous_close IS NOT NULL AND previous_close <> 0
