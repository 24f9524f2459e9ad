-- Most recent stored price per coin: greatest date, then highest id.
SELECT coin, price, date, id
FROM (SELECT *, row_number() OVER (PARTITION BY coin ORDER BY date DESC, id DESC) AS rn
      FROM coin_records WHERE coin IS NOT NULL AND price IS NOT NULL)
WHERE rn = 1
