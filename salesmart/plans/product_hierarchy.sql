-- Completed revenue by category and subcategory with category subtotals and a grand total.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, r AS (
    SELECT p.category, p.subcategory, s.amount, s.ok
    FROM cur s LEFT JOIN product_catalog p ON s.product_id = p.product_id
), levels AS (
    SELECT 'subcategory' AS level, category, subcategory, sum(CASE WHEN ok THEN amount END) AS revenue
    FROM r GROUP BY 2, 3
    UNION ALL
    SELECT 'category', category, NULL, sum(CASE WHEN ok THEN amount END) FROM r GROUP BY 2
    UNION ALL
    SELECT 'total', NULL, NULL, sum(CASE WHEN ok THEN amount END) FROM r
)
SELECT level, category, subcategory, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM levels WHERE revenue IS NOT NULL ORDER BY level, category, subcategory
