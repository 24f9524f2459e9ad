-- Each stored price as the shortest decimal text that reads back as the same 32-bit float.
WITH floats AS (
    SELECT id, price, CAST(price AS FLOAT) AS f FROM coin_records
),
fixed AS (
    SELECT id, price,
           TRY_CAST(CASE
             WHEN CAST(printf('%.1g', f) AS FLOAT) = f THEN printf('%.1g', f)
             WHEN CAST(printf('%.2g', f) AS FLOAT) = f THEN printf('%.2g', f)
             WHEN CAST(printf('%.3g', f) AS FLOAT) = f THEN printf('%.3g', f)
             WHEN CAST(printf('%.4g', f) AS FLOAT) = f THEN printf('%.4g', f)
             WHEN CAST(printf('%.5g', f) AS FLOAT) = f THEN printf('%.5g', f)
             WHEN CAST(printf('%.6g', f) AS FLOAT) = f THEN printf('%.6g', f)
             WHEN CAST(printf('%.7g', f) AS FLOAT) = f THEN printf('%.7g', f)
             WHEN CAST(printf('%.8g', f) AS FLOAT) = f THEN printf('%.8g', f)
             WHEN CAST(printf('%.9g', f) AS FLOAT) = f THEN printf('%.9g', f)
           END AS DECIMAL(31,16)) AS price_fixed
    FROM floats
)
SELECT id, price, price_fixed, coalesce(price_fixed <> price, false) AS changed
FROM fixed
