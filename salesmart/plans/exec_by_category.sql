-- Completed revenue per product category, largest first.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT p.category, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s LEFT JOIN product_catalog p ON s.product_id = p.product_id GROUP BY 1
)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM m WHERE revenue IS NOT NULL ORDER BY revenue DESC
