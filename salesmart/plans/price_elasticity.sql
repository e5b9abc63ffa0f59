-- Slope of a product's share of the month's units against its price before volume discounts, as logarithms.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT product_id, date_trunc('month', sale_date) AS month, sum(quantity) AS units,
           sum(quantity * CAST(unit_price AS DOUBLE) / (1 - CAST(discount AS DOUBLE))) / sum(quantity) AS price
    FROM cur WHERE lower(rtrim(status)) = 'completada' AND product_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND discount < 1
        AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2
)
, p AS (SELECT product_id, ln(price) AS x, ln(units / sum(units) OVER (PARTITION BY month)) AS y FROM m)
, r AS (
    SELECT product_id, CAST(count(*) AS INTEGER) AS months, max(x) - min(x) > 1e-12 AS varied, regr_slope(y, x) AS slope,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
    FROM p GROUP BY 1 HAVING count(*) >= 3
)
SELECT product_id, months, CASE WHEN varied THEN slope END AS elasticity,
       CASE WHEN varied THEN sqrt(greatest(syy - slope * sxy, 0) / (months - 2) / sxx) END AS std_error
FROM r
