-- Change in completed revenue from 2023 to 2024 per product by volume, price and assortment.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, p AS (
    SELECT product_id,
           CAST(coalesce(sum(quantity) FILTER (year(sale_date) = 2023), 0) AS BIGINT) AS units_2023,
           CAST(coalesce(sum(quantity) FILTER (year(sale_date) = 2024), 0) AS BIGINT) AS units_2024,
           CAST(coalesce(sum(amount) FILTER (year(sale_date) = 2023), 0) AS DECIMAL(38,2)) AS revenue_2023,
           CAST(coalesce(sum(amount) FILTER (year(sale_date) = 2024), 0) AS DECIMAL(38,2)) AS revenue_2024
    FROM cur WHERE lower(rtrim(status)) = 'completada' AND year(sale_date) IN (2023, 2024) GROUP BY 1
)
, e AS (SELECT *, units_2023 > 0 AND units_2024 > 0 AS in_both, CAST(revenue_2023 AS DOUBLE) / nullif(units_2023, 0) AS price FROM p)
SELECT e.product_id, c.product_name, c.category, units_2023, units_2024, revenue_2023, revenue_2024,
       CASE WHEN in_both THEN (units_2024 - units_2023) * price ELSE 0.0::DOUBLE END AS volume_effect,
       CASE WHEN in_both THEN CAST(revenue_2024 AS DOUBLE) - units_2024 * price ELSE 0.0::DOUBLE END AS price_effect,
       CASE WHEN in_both THEN 0.0::DOUBLE ELSE CAST(revenue_2024 - revenue_2023 AS DOUBLE) END AS assortment_effect
FROM e LEFT JOIN product_catalog c ON c.product_id = e.product_id
