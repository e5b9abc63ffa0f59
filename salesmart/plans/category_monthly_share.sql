-- Each product category's share of completed revenue in every month.
WITH cur AS (
    SELECT *, lower(rtrim(status)) = 'completada' AS ok, lower(rtrim(status)) = 'anulada' AS cancelled
    FROM sale_facts
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
, m AS (
    SELECT strftime(s.sale_date, '%Y-%m') AS year_month, p.category, sum(CASE WHEN s.ok THEN s.amount END) AS revenue
    FROM cur s LEFT JOIN product_catalog p ON s.product_id = p.product_id
    WHERE s.sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2 HAVING sum(CASE WHEN s.ok THEN s.amount END) IS NOT NULL
)
SELECT year_month, category, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS share
FROM m ORDER BY year_month, category
