-- Each completed sale with the price of the same customer's and product's last sale on an earlier day.
WITH cur AS (
    SELECT * FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, s AS (SELECT * FROM cur WHERE lower(rtrim(status)) = 'completada' AND customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT s.sale_id, s.customer_id, s.product_id, s.sale_date, s.unit_price, p.sale_id AS previous_sale_id,
       p.sale_date AS previous_date, p.unit_price AS previous_price,
       CAST(s.unit_price AS DOUBLE) / nullif(CAST(p.unit_price AS DOUBLE), 0) - 1 AS price_change
FROM s LEFT JOIN s p ON p.customer_id = s.customer_id AND p.product_id = s.product_id
    AND p.sale_date < s.sale_date AND p.unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY p.sale_date DESC NULLS LAST, p.sale_id DESC) = 1
