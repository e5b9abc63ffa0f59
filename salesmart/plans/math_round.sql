-- Per product: completed revenue rounded to 0, 1 and 2 places, and mean amount to 4.
-- The mean is rounded half away from zero in whole cents, so no binary fraction enters it.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), done AS (SELECT * FROM cur WHERE ok),
per AS (
    SELECT product_id, sum(amount) AS rev, CAST(sum(amount) * 100 AS HUGEINT) AS cents,
           CAST(count(amount) AS HUGEINT) AS n
    FROM done GROUP BY 1
)
SELECT product_id, CAST(round(rev, 0) AS DECIMAL(38,0)) AS revenue_0, CAST(round(rev, 1) AS DECIMAL(38,1)) AS revenue_1,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue_2,
       CAST(CAST(sign(cents) * ((abs(cents) * 200 + n) // (2 * nullif(n, 0))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) AS mean_amount_4
FROM per
