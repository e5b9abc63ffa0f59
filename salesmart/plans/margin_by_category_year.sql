-- Revenue, cost at current product cost, margin and margin ratio per category and year.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT p.category, year(s.sale_date) AS year,
           sum(CASE WHEN s.ok THEN s.amount END) AS revenue,
           sum(CASE WHEN s.ok THEN s.quantity * p.unit_cost END) AS total_cost
    FROM cur s JOIN product_catalog p ON s.product_id = p.product_id
    WHERE s.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2
)
SELECT category, CAST(year AS INTEGER) AS year, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(total_cost AS DECIMAL(38,2)) AS total_cost,
       CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DECIMAL(38,2)) AS gross_margin,
       CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_ratio
FROM m WHERE coalesce(revenue, total_cost) IS NOT NULL ORDER BY category, year
