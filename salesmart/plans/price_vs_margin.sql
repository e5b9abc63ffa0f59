-- Per product: list price, margin ratio and completed revenue.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT p.product_id, p.product_name, p.category, p.list_price,
           sum(CASE WHEN s.ok THEN s.amount END) AS revenue,
           sum(CASE WHEN s.ok THEN s.quantity * p.unit_cost END) AS total_cost
    FROM cur s JOIN product_catalog p ON s.product_id = p.product_id GROUP BY 1, 2, 3, 4
)
SELECT product_id, product_name, category, list_price,
       CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_ratio,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM m WHERE coalesce(CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0), revenue) IS NOT NULL
ORDER BY product_id
