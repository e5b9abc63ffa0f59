-- Completed units and revenue per category and calendar month.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT p.category, strftime(s.sale_date, '%Y-%m') AS year_month,
           sum(CASE WHEN s.ok THEN s.quantity END) AS units_sold,
           sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s JOIN product_catalog p ON s.product_id = p.product_id
    WHERE s.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2
)
SELECT category, year_month, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM m WHERE coalesce(units_sold, revenue) IS NOT NULL ORDER BY category, year_month
