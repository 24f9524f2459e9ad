-- How much and how well each stored coin was recorded; null coin is one group.
SELECT coin, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS null_prices,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT price, date FROM coin_records c2
                                         WHERE c2.coin IS NOT DISTINCT FROM c.coin)) AS copies,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT CAST(date AS DATE)) AS days
FROM coin_records c
GROUP BY coin
