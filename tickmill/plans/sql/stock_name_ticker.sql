-- Ticker between the last '(' and the closing ')' of each stored stock name.
SELECT stock,
       CASE WHEN ends_with(stock, ')') AND contains(stock, '(')
                 AND length(split_part(stock, '(', -1)) > 1
            THEN left(split_part(stock, '(', -1), length(split_part(stock, '(', -1)) - 1) END AS ticker,
       count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM stock_records WHERE stock IS NOT NULL
GROUP BY stock
