-- Completed revenue, year-on-year ratio and margin ratio per calendar year.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT year(s.sale_date) AS year, sum(CASE WHEN s.ok THEN s.amount END) AS revenue,
           sum(CASE WHEN s.ok THEN s.quantity * p.unit_cost END) AS total_cost
    FROM cur s LEFT JOIN product_catalog p ON s.product_id = p.product_id
    WHERE s.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1
), x AS (
    SELECT c.year, c.revenue, c.total_cost, p.revenue AS revenue_last_year
    FROM m c LEFT JOIN m p ON p.year = c.year - 1
)
SELECT CAST(year AS INTEGER) AS year, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN revenue IS NULL AND revenue_last_year IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(revenue_last_year, 0) END AS DOUBLE) / NULLIF(CAST(revenue_last_year AS DOUBLE), 0) AS yoy_ratio,
       CAST(CASE WHEN revenue IS NULL AND total_cost IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(total_cost, 0) END AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS margin_ratio
FROM x WHERE coalesce(revenue, total_cost) IS NOT NULL ORDER BY year
